-- BG/NBD log-likelihood per repeat customer at the example parameters.
WITH s AS (__LIFETIME_SUMMARY__),
p AS (SELECT 0.243 AS r, 4.414 AS alpha, 0.793 AS a, 2.426 AS b)
SELECT customer_id,
       lgamma(r + frequency) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + frequency)
       - lgamma(b) - lgamma(a + b + frequency)
       + CASE WHEN frequency > 0 THEN
             greatest(-(r + frequency) * ln(alpha + age_weeks),
                      ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + recency_weeks))
             + ln(1 + exp(-abs(-(r + frequency) * ln(alpha + age_weeks)
                              - (ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + recency_weeks)))))
         ELSE -(r + frequency) * ln(alpha + age_weeks) END AS log_likelihood
FROM s, p
