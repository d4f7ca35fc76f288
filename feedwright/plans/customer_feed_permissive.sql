SELECT (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[1], '') AS INTEGER) END) AS custid, NULLIF(f[2], '') AS custfname, NULLIF(f[3], '') AS custlname, (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[4], '') AS INTEGER) END) AS custage, NULLIF(f[5], '') AS custprofession FROM (SELECT string_split(line, ',') AS f FROM customer_feed WHERE line <> '')
