-- Count, mean and sum of each historical value metric per value segment.
SELECT segment, count(*) AS customer_count,
       avg(total_transaction) AS total_transaction_mean, CAST(sum(total_transaction) AS BIGINT) AS total_transaction_sum,
       avg(total_unit) AS total_unit_mean, CAST(sum(total_unit) AS BIGINT) AS total_unit_sum,
       avg(total_purchase) AS total_purchase_mean, sum(total_purchase) AS total_purchase_sum,
       avg(avg_purchase_value) AS avg_purchase_value_mean, sum(avg_purchase_value) AS avg_purchase_value_sum,
       avg(avg_purchase_frequency) AS avg_purchase_frequency_mean, sum(avg_purchase_frequency) AS avg_purchase_frequency_sum,
       avg(profit_margin) AS profit_margin_mean, sum(profit_margin) AS profit_margin_sum,
       avg(customer_value) AS customer_value_mean, sum(customer_value) AS customer_value_sum,
       avg(cltv) AS cltv_mean, sum(cltv) AS cltv_sum
FROM (__CUSTOMER_TOTALS__) WHERE segment IS NOT NULL GROUP BY segment
