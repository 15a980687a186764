-- Customers and spend per (segment at the start of the second year, segment on all data).
WITH kept AS (
    SELECT *, CAST(quantity AS DECIMAL(20, 0)) * TRY_CAST(CASE WHEN CAST(price AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE price END AS DECIMAL(18, 2)) AS amount
    FROM invoice_lines
    WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
      AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
      AND NOT (CAST(price AS VARCHAR) ILIKE '%nan%') AND customer_id IS NOT NULL AND country IS NOT NULL
      AND ingested_at IS NOT NULL AND strpos(invoice, 'C') = 0 AND quantity > 0
),
cut AS (SELECT make_timestamp(year(min(invoice_date)) + 1, 1, 1, 0, 0, 0) AS cutoff FROM kept),
before_metrics AS (
    SELECT customer_id,
           CAST(floor(date_diff('microsecond', max(invoice_date), any_value(cutoff)) / 86400000000.0) AS BIGINT) AS recency,
           count(DISTINCT invoice) AS frequency, CAST(sum(amount) AS DOUBLE) AS monetary
    FROM kept, cut WHERE invoice_date < cutoff GROUP BY customer_id HAVING sum(amount) > 0
),
before_ranked AS (
    SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency) AS r_rank,
           row_number() OVER (ORDER BY frequency, customer_id) AS f_rank FROM before_metrics
),
before_seg AS (
    SELECT customer_id, CASE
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
       END AS segment FROM (
        SELECT customer_id,
               6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (r_rank - 1) + n - 2) // (n - 1)) END AS recency_score,
               CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (f_rank - 1) + n - 2) // (n - 1)) END AS frequency_score
        FROM before_ranked)
),
after_seg AS (SELECT customer_id, segment, monetary FROM (__RFM_SEGMENTS__))
SELECT b.segment AS segment_before, a.segment AS segment_after, count(*) AS customer_count,
       CAST(sum(CAST(a.monetary AS DECIMAL(38, 2))) AS DOUBLE) AS monetary_total
FROM after_seg a LEFT JOIN before_seg b USING (customer_id)
GROUP BY 1, 2
