-- Lapsed good, hibernating and new shoppers interested in the men's or children's categories.
SELECT DISTINCT p.master_id
FROM (__PREPARED_CHANNELS__) p JOIN (__CHANNEL_RFM_SEGMENTS__) r ON r.customer_id = p.master_id
WHERE r.segment IN ('cant_loose', 'hibernating', 'new_customers')
  AND (strpos(p.interested_in_categories_12, 'ERKEK') > 0 OR strpos(p.interested_in_categories_12, 'COCUK') > 0)
