WITH sp AS (
  SELECT feed_file, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM customer_feed
), acc AS (
  SELECT *, len(f) >= 5 AND (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NOT NULL AS ok FROM sp
)
SELECT feed_file, line_no, line, CASE WHEN len(f) < 5 THEN 'too_few_fields' ELSE 'bad_number' END AS reason FROM acc WHERE NOT ok
