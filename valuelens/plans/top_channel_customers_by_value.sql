-- The ten shoppers with the highest combined spend.
SELECT CAST(row_number() OVER (ORDER BY customer_value_total DESC, master_id) AS INTEGER) AS top_rank,
       master_id, order_channel, order_num_total, customer_value_total
FROM (__PREPARED_CHANNELS__) WHERE customer_value_total IS NOT NULL
ORDER BY customer_value_total DESC, master_id LIMIT 10
