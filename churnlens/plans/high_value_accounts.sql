SELECT * FROM accounts WHERE mrr >= 3000
