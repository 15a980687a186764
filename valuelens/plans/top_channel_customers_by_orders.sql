-- The ten shoppers with the most combined orders.
SELECT CAST(row_number() OVER (ORDER BY order_num_total DESC, master_id) AS INTEGER) AS top_rank,
       master_id, order_channel, order_num_total, customer_value_total
FROM (__PREPARED_CHANNELS__)
ORDER BY order_num_total DESC, master_id LIMIT 10
