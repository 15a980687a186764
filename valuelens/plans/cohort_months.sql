-- Activity and spend of each first-purchase month's customers in every month up to the latest sale.
WITH lines AS (
    SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, CAST(line_total AS DECIMAL(38, 2)) AS amount
    FROM (__CLEAN_INVOICE_LINES__)
),
first AS (SELECT customer_id, min(month) AS cohort FROM lines GROUP BY customer_id),
cohorts AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort),
grid AS (
    SELECT cohort, cohort_size, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM lines), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM cohorts
),
cells AS (
    SELECT g.*, (SELECT count(DISTINCT l.customer_id) FROM lines l JOIN first f USING (customer_id) WHERE f.cohort = g.cohort AND l.month = g.month) AS active,
           (SELECT coalesce(sum(amount), 0) FROM lines l JOIN first f USING (customer_id) WHERE f.cohort = g.cohort AND l.month = g.month) AS spend,
           (SELECT coalesce(sum(amount), 0) FROM lines l JOIN first f USING (customer_id) WHERE f.cohort = g.cohort AND l.month <= g.month) AS so_far
    FROM grid g
)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_number, cohort_size, active AS active_customers,
       active / cohort_size AS retention_rate, CAST(spend AS DOUBLE) AS spend, CAST(so_far AS DOUBLE) / cohort_size AS cumulative_value
FROM cells
