-- Span, age, invoices and average spend per repeat customer of the capped lines.
WITH lines AS (__CAPPED_LINES__),
as_of AS (SELECT CAST(CAST(max(invoice_date) AS DATE) AS TIMESTAMP) + INTERVAL 2 DAY AS as_of FROM lines),
per_customer AS (
    SELECT customer_id, min(invoice_date) AS first, max(invoice_date) AS last,
           count(DISTINCT invoice) AS frequency, sum(line_total) AS total
    FROM lines GROUP BY customer_id
)
SELECT customer_id,
       floor(date_diff('microsecond', first, last) / 86400000000.0) / 7.0 AS recency_weeks,
       floor(date_diff('microsecond', first, as_of) / 86400000000.0) / 7.0 AS age_weeks,
       CAST(frequency AS BIGINT) AS frequency, total / frequency AS monetary
FROM per_customer, as_of WHERE frequency > 1
