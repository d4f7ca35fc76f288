SELECT * FROM (SELECT (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[1], '') AS INTEGER) END) AS id, NULLIF(f[2], '') AS custfname, NULLIF(f[3], '') AS custlname, (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[4], '') AS SMALLINT) END) AS custage, NULLIF(f[5], '') AS custprofession
FROM (SELECT string_split(line, ',') AS f FROM customer_feed WHERE line <> '') WHERE len(f) = 5
  AND (f[1] = '' OR (CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END) IS NOT NULL) AND (f[4] = '' OR (CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS SMALLINT) END) IS NOT NULL)) WHERE id IS NOT NULL AND custfname IS NOT NULL
