-- Ids of customers in the new_customers segment.
SELECT customer_id AS new_customer_id FROM (__RFM_SEGMENTS__) WHERE segment = 'new_customers'
