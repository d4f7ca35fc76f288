SELECT event_date, count(*) AS txn_count, count(*) FILTER (WHERE lag > 3) AS late_count,
       count(*) FILTER (WHERE lag < 0) AS early_count, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT (CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(dt, '%m-%d-%Y') AS DATE) END) AS event_date, date_diff('day', (CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(dt, '%m-%d-%Y') AS DATE) END), CAST(ingest_ts AS DATE)) AS lag FROM txns)
WHERE event_date IS NOT NULL GROUP BY event_date
