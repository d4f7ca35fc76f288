WITH latest AS (
  SELECT txnid, dt, cid, amt, category, product, city, state, transtype, ingest_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY txnid ORDER BY ingest_ts DESC, dt DESC NULLS LAST, cid DESC NULLS LAST,
        amt DESC NULLS LAST, category DESC NULLS LAST, product DESC NULLS LAST, city DESC NULLS LAST,
        state DESC NULLS LAST, transtype DESC NULLS LAST) AS rn
    FROM txns) WHERE rn = 1
)
SELECT city, event_date, count(*) AS txn_count, CAST(sum(amt) AS DOUBLE) AS total_amt
FROM (SELECT city, amt, (CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(dt, '%m-%d-%Y') AS DATE) END) AS event_date FROM latest) WHERE event_date IS NOT NULL
GROUP BY city, event_date
