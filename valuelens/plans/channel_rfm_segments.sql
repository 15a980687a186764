-- RFM scores and segments per shopper from channel totals, relative to the latest last order plus 1 day.
WITH dedup AS (SELECT DISTINCT * FROM customer_channels),
parsed AS (
    SELECT master_id, order_channel, last_order_channel,
           CASE WHEN regexp_full_match(first_order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN coalesce(try_strptime(first_order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(first_order_date, '%Y-%m-%d')) END AS first_order_date,
           CASE WHEN regexp_full_match(last_order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN coalesce(try_strptime(last_order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(last_order_date, '%Y-%m-%d')) END AS last_order_date,
           CASE WHEN regexp_full_match(last_order_date_online, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN coalesce(try_strptime(last_order_date_online, '%Y-%m-%d %H:%M:%S'), try_strptime(last_order_date_online, '%Y-%m-%d')) END AS last_order_date_online,
           CASE WHEN regexp_full_match(last_order_date_offline, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN coalesce(try_strptime(last_order_date_offline, '%Y-%m-%d %H:%M:%S'), try_strptime(last_order_date_offline, '%Y-%m-%d')) END AS last_order_date_offline,
           order_num_total_ever_online, order_num_total_ever_offline,
           customer_value_total_ever_online, customer_value_total_ever_offline, interested_in_categories_12,
           first_order_date AS t1, last_order_date AS t2, last_order_date_online AS t3, last_order_date_offline AS t4
    FROM dedup
),
prepared AS (
    SELECT * EXCLUDE (t1, t2, t3, t4),
           order_num_total_ever_online + order_num_total_ever_offline AS order_num_total,
           customer_value_total_ever_online + customer_value_total_ever_offline AS customer_value_total
    FROM parsed
    WHERE (t1 IS NULL OR first_order_date IS NOT NULL) AND (t2 IS NULL OR last_order_date IS NOT NULL)
      AND (t3 IS NULL OR last_order_date_online IS NOT NULL) AND (t4 IS NULL OR last_order_date_offline IS NOT NULL)
),
as_of AS (SELECT max(last_order_date) + INTERVAL 1 DAY AS as_of FROM prepared),
metrics AS (
    SELECT master_id AS customer_id,
           CAST(floor(date_diff('microsecond', last_order_date, as_of) / 86400000000.0) AS BIGINT) AS recency,
           CAST(order_num_total AS BIGINT) AS frequency, customer_value_total AS monetary
    FROM prepared, as_of
),
ranked AS (
    SELECT *, count(recency) OVER () AS nr, count(frequency) OVER () AS nf, count(monetary) OVER () AS nm,
           rank() OVER (ORDER BY recency) AS r_rank,
           row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
           CASE WHEN monetary IS NOT NULL THEN rank() OVER (ORDER BY monetary NULLS LAST) END AS m_rank
    FROM metrics
),
scored AS (
    SELECT customer_id, recency, frequency, monetary,
           CAST(6 - CASE WHEN nr = 1 THEN 1 ELSE greatest(1, (5 * (r_rank - 1) + nr - 2) // (nr - 1)) END AS INTEGER) AS recency_score,
           CAST(CASE WHEN nf = 1 THEN 1 ELSE greatest(1, (5 * (f_rank - 1) + nf - 2) // (nf - 1)) END AS INTEGER) AS frequency_score,
           CAST(CASE WHEN m_rank IS NULL THEN NULL WHEN nm = 1 THEN 1 ELSE greatest(1, (5 * (m_rank - 1) + nm - 2) // (nm - 1)) END AS INTEGER) AS monetary_score
    FROM ranked
)
SELECT customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
       CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rf_score,
       CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS rfm_score,
       CASE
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
       END AS segment
FROM scored
