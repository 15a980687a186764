-- Customers, spend and mean CLTV per (RFM segment, value segment).
SELECT r.segment AS rfm_segment, c.segment AS value_segment, count(*) AS customer_count,
       sum(c.total_purchase) AS total_purchase_sum, avg(c.cltv) AS cltv_mean
FROM (__RFM_SEGMENTS__) r JOIN (__CUSTOMER_TOTALS__) c USING (customer_id)
GROUP BY 1, 2
