WITH v AS (
  SELECT txnid, amt, ingest_ts,
         row_number() OVER w AS rn,
         lag(amt) OVER w AS prev_amt
  FROM txns
  WINDOW w AS (PARTITION BY txnid ORDER BY ingest_ts ASC, dt ASC NULLS FIRST, cid ASC NULLS FIRST, amt ASC NULLS FIRST,
               category ASC NULLS FIRST, product ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST,
               transtype ASC NULLS FIRST)
)
SELECT CAST(ingest_ts AS DATE) AS arrival_date, count(*) AS resent_rows,
       count(*) FILTER (WHERE amt IS DISTINCT FROM prev_amt) AS amount_changed,
       count(DISTINCT txnid) AS resent_ids
FROM v WHERE rn > 1 GROUP BY CAST(ingest_ts AS DATE)
