-- Shoppers, orders and spend per sign-up channel as written.
SELECT order_channel, count(*) AS customer_count, CAST(sum(order_num_total) AS BIGINT) AS order_num_total,
       coalesce(sum(customer_value_total), 0.0) AS customer_value_total
FROM (__PREPARED_CHANNELS__) GROUP BY order_channel
