-- Customers and mean metrics per RFM segment; the segment rows come from the RFM segment query.
SELECT segment, count(*) AS customer_count, avg(recency) AS recency_mean,
       avg(frequency) AS frequency_mean, avg(monetary) AS monetary_mean
FROM (__RFM_SEGMENTS__) GROUP BY segment
