SELECT * FROM db_customer WHERE transactamt > 10000 AND custid > 3
