WITH latest AS (
  SELECT txnid, dt, cid, amt, category, product, city, state, transtype, ingest_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY txnid ORDER BY ingest_ts DESC, dt DESC NULLS LAST, cid DESC NULLS LAST,
        amt DESC NULLS LAST, category DESC NULLS LAST, product DESC NULLS LAST, city DESC NULLS LAST,
        state DESC NULLS LAST, transtype DESC NULLS LAST) AS rn
    FROM txns) WHERE rn = 1
), bought AS (
  SELECT DISTINCT cid, product FROM latest WHERE cid IS NOT NULL AND product IS NOT NULL AND (amt IS NULL OR amt >= 0)
), total AS (SELECT count(DISTINCT cid) AS n FROM bought),
sizes AS (SELECT product, count(*) AS customers FROM bought GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS both_customers
  FROM bought a JOIN bought b ON a.cid = b.cid AND a.product < b.product GROUP BY ALL
)
SELECT product_a, product_b, sa.customers AS customers_a, sb.customers AS customers_b, both_customers,
       CAST(both_customers AS DOUBLE) * n / (CAST(sa.customers AS DOUBLE) * sb.customers) AS lift
FROM pairs JOIN sizes sa ON sa.product = product_a JOIN sizes sb ON sb.product = product_b, total
WHERE 1000 * both_customers >= n
