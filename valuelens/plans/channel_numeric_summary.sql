-- Count, mean, sample std, min, interpolated quartiles and max per numeric shopper column.
WITH v AS (
    SELECT 'order_num_total_ever_online' AS column_name, CAST(order_num_total_ever_online AS DOUBLE) AS x FROM customer_channels
    UNION ALL SELECT 'order_num_total_ever_offline', CAST(order_num_total_ever_offline AS DOUBLE) FROM customer_channels
    UNION ALL SELECT 'customer_value_total_ever_online', CASE WHEN (CAST(customer_value_total_ever_online AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE customer_value_total_ever_online END FROM customer_channels
    UNION ALL SELECT 'customer_value_total_ever_offline', CASE WHEN (CAST(customer_value_total_ever_offline AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE customer_value_total_ever_offline END FROM customer_channels
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY column_name
