-- Actual and expected customers per purchase count 0..6 (6 meaning 6 or more), example parameters.
WITH s AS (__LIFETIME_SUMMARY__),
p AS (SELECT 0.243 AS r, 4.414 AS alpha, 0.793 AS a, 2.426 AS b),
j AS (SELECT range AS j FROM range(0, 6)),
nb AS (
    SELECT customer_id, j, age_weeks, r, alpha, a, b,
           exp(lgamma(r + j) - lgamma(r) - lgamma(j + 1) + r * ln(alpha / (alpha + age_weeks))
               + CASE WHEN j = 0 THEN 0 ELSE j * ln(age_weeks / (alpha + age_weeks)) END) AS nb
    FROM s, p, j
),
cum AS (
    SELECT *, coalesce(sum(nb) OVER (PARTITION BY customer_id ORDER BY j ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM nb
),
prob AS (
    SELECT customer_id, j,
           exp(lgamma(a) + lgamma(b + j) - lgamma(a + b + j) - (lgamma(a) + lgamma(b) - lgamma(a + b))) * nb
           + CASE WHEN j > 0 THEN exp(lgamma(a + 1) + lgamma(b + j - 1) - lgamma(a + b + j)
                                      - (lgamma(a) + lgamma(b) - lgamma(a + b))) * (1 - below) ELSE 0 END AS pj
    FROM cum
),
model AS (
    SELECT j AS frequency_bin, sum(pj) AS model_customers FROM prob GROUP BY j
    UNION ALL
    SELECT 6, sum(1 - total) FROM (SELECT customer_id, sum(pj) AS total FROM prob GROUP BY customer_id)
),
actual AS (
    SELECT least(frequency, 6) AS frequency_bin, count(*) AS actual_customers FROM s GROUP BY 1
)
SELECT CAST(m.frequency_bin AS INTEGER) AS frequency_bin, CAST(coalesce(a.actual_customers, 0) AS BIGINT) AS actual_customers,
       m.model_customers
FROM model m LEFT JOIN actual a USING (frequency_bin)
