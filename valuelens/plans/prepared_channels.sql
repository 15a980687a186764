-- Shopper rows without exact repeats, dates parsed, rows with invalid dates left out, totals added.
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
)
SELECT * FROM prepared
