-- Count, mean, sample std, min, interpolated quartiles and max per numeric column.
WITH v AS (
    SELECT 'quantity' AS column_name, CAST(quantity AS DOUBLE) AS x FROM invoice_lines
    UNION ALL SELECT 'price', CASE WHEN (CAST(price AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE price END FROM invoice_lines
    UNION ALL SELECT 'customer_id', CAST(customer_id AS DOUBLE) FROM invoice_lines
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY column_name
