SELECT cid, count(*) AS txn_count, count(d) AS dated_count, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT d) AS active_days, CAST(sum(amt) AS DOUBLE) AS total_amt
FROM (SELECT cid, amt, (CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(dt, '%m-%d-%Y') AS DATE) END) AS d FROM txns WHERE cid IS NOT NULL) GROUP BY cid
