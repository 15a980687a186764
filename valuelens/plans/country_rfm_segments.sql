-- RFM scores and segments with customers ranked within the country of their latest sale.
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
    SELECT customer_id, max(invoice_date) AS last_invoice_date, count(DISTINCT invoice) AS frequency,
           sum(amount) AS spend, arg_min(country, (-epoch_us(invoice_date), country)) AS country
    FROM kept GROUP BY customer_id HAVING sum(amount) > 0
),
metrics AS (
    SELECT customer_id, country,
           CAST(floor(date_diff('microsecond', last_invoice_date, as_of) / 86400000000.0) AS BIGINT) AS recency,
           CAST(frequency AS BIGINT) AS frequency, CAST(spend AS DOUBLE) AS monetary
    FROM per_customer, as_of
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS n,
           rank() OVER (PARTITION BY country ORDER BY recency) AS r_rank,
           row_number() OVER (PARTITION BY country ORDER BY frequency, customer_id) AS f_rank,
           rank() OVER (PARTITION BY country ORDER BY monetary) AS m_rank
    FROM metrics
),
scored AS (
    SELECT customer_id, country, recency, frequency, monetary,
           CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS recency_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (f_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS frequency_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) END AS INTEGER) AS monetary_score
    FROM ranked
)
SELECT customer_id, country, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
       CASE
           WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'hibernating'
           WHEN recency_score <= 2 AND frequency_score <= 4 THEN 'at_risk'
           WHEN recency_score <= 2 THEN 'cant_loose'
           WHEN recency_score = 3 AND frequency_score <= 2 THEN 'about_to_sleep'
           WHEN recency_score = 3 AND frequency_score = 3 THEN 'need_attention'
           WHEN recency_score IN (3, 4) AND frequency_score >= 4 THEN 'loyal_customers'
           WHEN recency_score = 4 AND frequency_score = 1 THEN 'promising'
           WHEN recency_score = 5 AND frequency_score = 1 THEN 'new_customers'
           WHEN frequency_score IN (2, 3) THEN 'potential_loyalists'
           ELSE 'champions'
       END AS segment
FROM scored
