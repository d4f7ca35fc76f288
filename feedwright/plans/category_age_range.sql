WITH rows5 AS (
  SELECT (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[1], '') AS INTEGER) END) AS custid, NULLIF(f[2], '') AS custfname, NULLIF(f[3], '') AS custlname,
         (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[4], '') AS INTEGER) END) AS custage, NULLIF(f[5], '') AS custprofession
  FROM (SELECT string_split(line, ',') AS f FROM customer_feed) WHERE len(f) = 5
),
keyed AS (
  SELECT custid, custfname, custlname, custage, CASE COALESCE(custprofession, 'UNKNOWN') WHEN 'Actor' THEN 'Stars' WHEN 'Artist' THEN 'Stars' WHEN 'Cine stars' THEN 'Stars' WHEN 'Serial Actors' THEN 'Stars' WHEN 'Reporter' THEN 'Media person' WHEN 'Musician' THEN 'Instrumentist' ELSE COALESCE(custprofession, 'UNKNOWN') END AS custprofession
  FROM rows5 WHERE custid IS NOT NULL
),
cleansed AS (SELECT DISTINCT * FROM keyed),
curated AS (
  SELECT custid, custprofession AS profession, contains(custprofession, 'Pilot') AS isapilot,
         'CustInfo' AS typeofdata, custage AS age,
         upper(regexp_replace(fullname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS trimmedname,
         replace(replace(upper(substr(regexp_replace(fullname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 1)) || substr(regexp_replace(fullname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 2), ' ', '.'), '-', '.')
           || CAST(custid AS VARCHAR) || '@example.com' AS mailid,
         CASE WHEN regexp_replace(custprofession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('Police officer', 'Politician', 'Judge') THEN 'Government' WHEN regexp_replace(custprofession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('Automotive mechanic', 'Economist', 'Loan officer') THEN 'Worker' WHEN regexp_replace(custprofession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('Psychologist', 'Veterinarian', 'Doctor') THEN 'Medical' WHEN regexp_replace(custprofession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('Civil engineer', 'Computer hardware engineer', 'Engineering technician') THEN 'Engineering' ELSE 'Others' END AS cat
  FROM (SELECT *, CASE WHEN custfname IS NULL OR custlname IS NULL THEN NULL ELSE custfname || ' ' || custlname END AS fullname FROM cleansed)
  WHERE custage > 20 AND NOT contains(custprofession, 'Reporter')
)
SELECT cat, max(age) AS maxage, min(age) AS minage FROM curated WHERE age > 5 GROUP BY cat
