-- Gamma-Gamma spend log-likelihood per repeat customer at the example parameters.
WITH s AS (__LIFETIME_SUMMARY__),
p AS (SELECT 6.0 AS p, 4.0 AS q, 15.0 AS v)
SELECT customer_id,
       CASE WHEN monetary > 0 THEN
           lgamma(p * frequency + q) - lgamma(p * frequency) - lgamma(q) + q * ln(v)
           + (p * frequency - 1) * ln(monetary) + p * frequency * ln(frequency)
           - (p * frequency + q) * ln(v + frequency * monetary)
       END AS log_likelihood
FROM s, p
