SELECT * FROM accounts a WHERE EXISTS (SELECT 1 FROM alerts al WHERE al.customer_id = a.id)
