-- Recency, frequency and spend per customer relative to the latest sale plus two days.
WITH kept AS (
    SELECT *, CAST(quantity AS DECIMAL(20, 0)) * TRY_CAST(CASE WHEN CAST(price AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE price END AS DECIMAL(18, 2)) AS amount
    FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
      AND NOT (CAST(price AS VARCHAR) ILIKE '%nan%') AND customer_id IS NOT NULL AND country IS NOT NULL
      AND ingested_at IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0
),
as_of AS (SELECT max(invoice_date) + INTERVAL 2 DAY AS as_of FROM kept),
per_customer AS (
    SELECT customer_id, max(invoice_date) AS last_invoice_date,
           count(DISTINCT invoice) AS frequency, sum(amount) AS spend
    FROM kept GROUP BY customer_id HAVING sum(amount) > 0
)
SELECT customer_id, last_invoice_date,
       CAST(floor(date_diff('microsecond', last_invoice_date, as_of) / 86400000000.0) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency, CAST(spend AS DOUBLE) AS monetary, as_of
FROM per_customer, as_of
