WITH sp AS (
  SELECT feed_file, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM customer_feed
), acc AS (
  SELECT *, len(f) >= 5 AND (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NOT NULL AS ok FROM sp
)
SELECT * FROM (SELECT (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) AS custid, f[2] AS custfname, f[3] AS custlname, (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) AS custage, f[5] AS custprofession FROM acc WHERE ok) WHERE custprofession = 'Pilot' AND custage > 35
