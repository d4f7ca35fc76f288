WITH parsed AS (
  SELECT len(f) = 5 AS parsed, (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[1], '') AS INTEGER) END) AS custid, NULLIF(f[2], '') AS custfname, NULLIF(f[3], '') AS custlname,
         (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[4], '') AS INTEGER) END) AS custage, NULLIF(f[5], '') AS prof
  FROM (SELECT string_split(line, ',') AS f FROM customer_feed)
),
k AS (
  SELECT *, CASE COALESCE(prof, 'UNKNOWN') WHEN 'Actor' THEN 'Stars' WHEN 'Artist' THEN 'Stars' WHEN 'Cine stars' THEN 'Stars' WHEN 'Serial Actors' THEN 'Stars' WHEN 'Reporter' THEN 'Media person' WHEN 'Musician' THEN 'Instrumentist' ELSE COALESCE(prof, 'UNKNOWN') END AS after FROM parsed WHERE parsed AND custid IS NOT NULL
)
SELECT (SELECT count(*) FROM customer_feed) AS raw_lines,
       (SELECT count(*) FROM parsed WHERE parsed) AS parsed_rows,
       (SELECT count(*) FROM parsed WHERE parsed AND custid IS NULL) AS null_key_rows,
       (SELECT count(*) FROM k) AS keyed_rows,
       (SELECT count(*) FROM k WHERE prof IS NULL) AS unknown_rows,
       (SELECT count(*) FROM k WHERE prof IN ('Actor', 'Artist', 'Cine stars')) AS stars_before,
       (SELECT count(*) FROM k WHERE after = 'Stars') AS stars_after,
       (SELECT count(*) FROM (SELECT DISTINCT custid, custfname, custlname, custage, after FROM k)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT custid, custfname FROM k)) AS id_name_rows
