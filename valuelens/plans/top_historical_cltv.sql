-- The five customers with the highest CLTV score.
SELECT CAST(row_number() OVER (ORDER BY cltv DESC, customer_id) AS INTEGER) AS top_rank,
       customer_id, cltv, total_purchase, total_transaction, segment
FROM (__CUSTOMER_TOTALS__) WHERE cltv IS NOT NULL
ORDER BY cltv DESC, customer_id LIMIT 5
