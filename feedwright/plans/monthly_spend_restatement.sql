WITH versions AS (
  SELECT DISTINCT txnid, ingest_ts, category, amt, CAST(date_trunc('month', (CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(dt, '%m-%d-%Y') AS DATE) END)) AS DATE) AS month FROM txns
), months AS (
  SELECT DISTINCT month, CAST(month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP) AS closes FROM versions WHERE month IS NOT NULL
), closed AS (
  SELECT m.month, s.category, count(*) AS n, coalesce(sum(s.amt), 0) AS amt
  FROM months m, (SELECT m.month AS at, v.*, row_number() OVER (PARTITION BY m.month, v.txnid ORDER BY v.ingest_ts DESC) AS rn
                  FROM months m JOIN versions v ON v.ingest_ts < m.closes) s
  WHERE s.at = m.month AND s.rn = 1 AND s.month = m.month GROUP BY ALL
), final AS (
  SELECT month, category, count(*) AS n, coalesce(sum(amt), 0) AS amt
  FROM (SELECT *, row_number() OVER (PARTITION BY txnid ORDER BY ingest_ts DESC) AS rn FROM versions)
  WHERE rn = 1 AND month IS NOT NULL GROUP BY ALL
)
SELECT coalesce(c.month, f.month) AS month, coalesce(c.category, f.category) AS category,
       coalesce(c.n, 0) AS closed_count, CAST(coalesce(c.amt, 0) AS DOUBLE) AS closed_amt,
       coalesce(f.n, 0) AS final_count, CAST(coalesce(f.amt, 0) AS DOUBLE) AS final_amt
FROM closed c FULL JOIN final f ON c.month = f.month AND c.category IS NOT DISTINCT FROM f.category
