SELECT * FROM txns
