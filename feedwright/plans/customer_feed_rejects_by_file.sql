WITH sp AS (
  SELECT feed_file, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM customer_feed
), judged AS (
  SELECT feed_file,
         CASE WHEN len(f) < 5 THEN 'too_few_fields'
              WHEN (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NULL
                OR (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END) IS NULL
              THEN 'bad_number' END AS reason
  FROM sp
)
SELECT feed_file, reason, count(*) AS n_lines FROM judged WHERE reason IS NOT NULL GROUP BY feed_file, reason
