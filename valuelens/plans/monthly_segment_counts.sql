-- Segment sizes and spend at every month start, each snapshot scored on the history before it.
WITH kept AS (
    SELECT *, CAST(quantity AS DECIMAL(20, 0)) * TRY_CAST(CASE WHEN CAST(price AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE price END AS DECIMAL(18, 2)) AS amount
    FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
      AND NOT (CAST(price AS VARCHAR) ILIKE '%nan%') AND customer_id IS NOT NULL AND country IS NOT NULL
      AND ingested_at IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0
),
bounds AS (SELECT date_trunc('month', min(invoice_date)) + INTERVAL 1 MONTH AS lo,
                  date_trunc('month', max(invoice_date)) + INTERVAL 1 MONTH AS hi FROM kept),
dates AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS as_of FROM bounds),
metrics AS (
    SELECT d.as_of, k.customer_id,
           CAST(floor(date_diff('microsecond', max(k.invoice_date), d.as_of) / 86400000000.0) AS BIGINT) AS recency,
           count(DISTINCT k.invoice) AS frequency, sum(k.amount) AS spend
    FROM dates d JOIN kept k ON k.invoice_date < d.as_of
    GROUP BY d.as_of, k.customer_id HAVING sum(k.amount) > 0
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY as_of) AS n,
           rank() OVER (PARTITION BY as_of ORDER BY recency) AS r_rank,
           row_number() OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS f_rank
    FROM metrics
),
scored AS (
    SELECT as_of, spend,
           6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) END AS recency_score,
           CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (f_rank - 1) + n - 2) // (n - 1)) END AS frequency_score
    FROM ranked
)
SELECT as_of, CASE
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
       END AS segment, count(*) AS customer_count, CAST(sum(spend) AS DOUBLE) AS monetary_total
FROM scored GROUP BY 1, 2
