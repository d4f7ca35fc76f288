WITH rows5 AS (
  SELECT feed_file, line_no, (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[1], '') AS INTEGER) END) AS custid, NULLIF(f[2], '') AS custfname, NULLIF(f[3], '') AS custlname,
         (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[4], '') AS INTEGER) END) AS custage, NULLIF(f[5], '') AS custprofession
  FROM (SELECT feed_file, line_no, string_split(line, ',') AS f FROM customer_feed) WHERE len(f) = 5
),
keyed AS (
  SELECT feed_file, line_no, custid, custfname, custlname, custage, CASE COALESCE(custprofession, 'UNKNOWN') WHEN 'Actor' THEN 'Stars' WHEN 'Artist' THEN 'Stars' WHEN 'Cine stars' THEN 'Stars' WHEN 'Serial Actors' THEN 'Stars' WHEN 'Reporter' THEN 'Media person' WHEN 'Musician' THEN 'Instrumentist' ELSE COALESCE(custprofession, 'UNKNOWN') END AS custprofession
  FROM rows5 WHERE custid IS NOT NULL
),
states AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_file, custid ORDER BY line_no DESC) AS rn FROM keyed) WHERE rn = 1
),
begins AS (
  SELECT * FROM (
    SELECT *, lag(struct_pack(a := custfname, b := custlname, c := custage, d := custprofession)) OVER w AS before, row_number() OVER w AS nth
    FROM states WINDOW w AS (PARTITION BY custid ORDER BY feed_file))
  WHERE nth = 1 OR before.a IS DISTINCT FROM custfname OR before.b IS DISTINCT FROM custlname
     OR before.c IS DISTINCT FROM custage OR before.d IS DISTINCT FROM custprofession
)
SELECT custid, CAST(row_number() OVER w AS INTEGER) AS version, custfname, custlname, custage, custprofession,
       feed_file AS valid_from, lead(feed_file) OVER w AS valid_to, lead(feed_file) OVER w IS NULL AS is_current
FROM begins WINDOW w AS (PARTITION BY custid ORDER BY feed_file)
