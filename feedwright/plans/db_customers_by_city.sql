SELECT city, count(*) AS n_customers, avg(age) AS avg_age, min(createdt) AS first_created, max(createdt) AS last_created,
       CAST(sum(transactamt) AS BIGINT) AS total_amt
FROM db_customer GROUP BY city
