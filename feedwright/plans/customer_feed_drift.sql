WITH sp AS (
  SELECT feed_file, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM customer_feed
), acc AS (
  SELECT *, len(f) >= 5 AND (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NOT NULL AS ok FROM sp
), files AS (
  SELECT feed_file, count(*) AS line_count, count(*) FILTER (WHERE NOT ok) AS rejected_count FROM acc GROUP BY feed_file
), totals AS (
  SELECT *, sum(line_count) OVER w AS prior_lines, sum(rejected_count) OVER w AS prior_rejected
  FROM files WINDOW w AS (ORDER BY feed_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT feed_file, line_count, rejected_count, rejected_count / line_count AS reject_share,
       CAST(prior_rejected AS DOUBLE) / CAST(prior_lines AS DOUBLE) AS prior_share,
       coalesce(4 * rejected_count * prior_lines > 5 * prior_rejected * line_count, false) AS suspect
FROM totals
