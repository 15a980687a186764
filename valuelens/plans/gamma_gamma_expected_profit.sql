-- Expected spend per purchase per repeat customer at the example parameters.
WITH s AS (__LIFETIME_SUMMARY__)
SELECT customer_id,
       CASE WHEN 6.0 * frequency + 4.0 - 1 > 0
            THEN 6.0 * (15.0 + frequency * monetary) / (6.0 * frequency + 4.0 - 1) END AS expected_average_profit
FROM s
