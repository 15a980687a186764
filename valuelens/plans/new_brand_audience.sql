-- Champions and loyal shoppers interested in the women's category.
SELECT DISTINCT p.master_id
FROM (__PREPARED_CHANNELS__) p JOIN (__CHANNEL_RFM_SEGMENTS__) r ON r.customer_id = p.master_id
WHERE r.segment IN ('champions', 'loyal_customers') AND strpos(p.interested_in_categories_12, 'KADIN') > 0
