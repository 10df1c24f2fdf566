SELECT * FROM accounts WHERE plan = 'enterprise'
