WITH latest AS (
  SELECT txnid, dt, cid, amt, category, product, city, state, transtype, ingest_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY txnid ORDER BY ingest_ts DESC, dt DESC NULLS LAST, cid DESC NULLS LAST,
        amt DESC NULLS LAST, category DESC NULLS LAST, product DESC NULLS LAST, city DESC NULLS LAST,
        state DESC NULLS LAST, transtype DESC NULLS LAST) AS rn
    FROM txns) WHERE rn = 1
), months AS (
  SELECT DISTINCT cid, CAST(date_trunc('month', (CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(dt, '%m-%d-%Y') AS DATE) END)) AS DATE) AS month FROM latest WHERE cid IS NOT NULL AND (CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(dt, '%m-%d-%Y') AS DATE) END) IS NOT NULL
), cohorts AS (SELECT *, min(month) OVER (PARTITION BY cid) AS cohort_month FROM months),
sizes AS (SELECT cohort_month, count(DISTINCT cid) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retained_share
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size
