WITH per AS (
  SELECT feed_file,
         count(*) FILTER (WHERE starts_with(line, 'trailer')) AS trailer_lines,
         count(*) FILTER (WHERE NOT starts_with(line, 'trailer')) AS other_lines,
         max(CASE WHEN regexp_full_match(line, 'trailer:[0-9]+') THEN TRY_CAST(substr(line, 9) AS BIGINT) END) AS d,
         count(*) FILTER (WHERE regexp_full_match(line, 'trailer:[0-9]+')) AS valid
  FROM customer_feed GROUP BY feed_file
)
SELECT feed_file, trailer_lines, other_lines,
       CASE WHEN trailer_lines = 1 AND valid = 1 THEN d END AS declared_count,
       trailer_lines = 1 AS complete,
       COALESCE(trailer_lines = 1 AND valid = 1 AND d = other_lines, false) AS count_ok
FROM per
