-- Shoppers and mean metrics per RFM segment from the channel totals.
SELECT segment, count(*) AS customer_count, avg(recency) AS recency_mean, avg(frequency) AS frequency_mean,
       avg(monetary) AS monetary_mean, count(monetary) AS monetary_count
FROM (__CHANNEL_RFM_SEGMENTS__) GROUP BY segment
