WITH rows5 AS (
  SELECT feed_file, line_no, (CASE WHEN regexp_full_match(NULLIF(f[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[1], '') AS INTEGER) END) AS custid, NULLIF(f[2], '') AS custfname, NULLIF(f[3], '') AS custlname,
         (CASE WHEN regexp_full_match(NULLIF(f[4], ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(f[4], '') AS INTEGER) END) AS custage, NULLIF(f[5], '') AS custprofession
  FROM (SELECT feed_file, line_no, string_split(line, ',') AS f FROM customer_feed) WHERE len(f) = 5
),
keyed AS (
  SELECT feed_file, line_no, custid, custfname, custlname, custage, CASE COALESCE(custprofession, 'UNKNOWN') WHEN 'Actor' THEN 'Stars' WHEN 'Artist' THEN 'Stars' WHEN 'Cine stars' THEN 'Stars' WHEN 'Serial Actors' THEN 'Stars' WHEN 'Reporter' THEN 'Media person' WHEN 'Musician' THEN 'Instrumentist' ELSE COALESCE(custprofession, 'UNKNOWN') END AS custprofession
  FROM rows5 WHERE custid IS NOT NULL
),
last_lines AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY custid ORDER BY feed_file DESC, line_no DESC) AS rn FROM keyed) WHERE rn = 1
), merged AS (
  SELECT coalesce(d.custid, f.custid) AS custid,
         CASE WHEN f.custid IS NULL THEN 'database' WHEN d.custid IS NULL THEN 'feed' ELSE 'both' END AS source,
         coalesce(firstname, custfname) AS firstname, coalesce(lastname, custlname) AS lastname, coalesce(age, custage) AS age,
         custprofession AS profession, city, createdt,
         list_filter([CASE WHEN upper(regexp_replace(firstname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> upper(regexp_replace(custfname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) THEN 'firstname' END,
                      CASE WHEN upper(regexp_replace(lastname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> upper(regexp_replace(custlname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) THEN 'lastname' END,
                      CASE WHEN age <> custage THEN 'age' END], lambda x: x IS NOT NULL) AS conflicts
  FROM db_customer d FULL JOIN last_lines f ON d.custid = f.custid
), named AS (SELECT *, regexp_replace((CASE WHEN firstname IS NOT NULL AND lastname IS NOT NULL THEN firstname || ' ' || lastname END), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS fullname FROM merged)
SELECT custid, source, firstname, lastname, age, profession, city, createdt,
       replace(replace(upper(substr(fullname, 1, 1)) || substr(fullname, 2), ' ', '.'), '-', '.') || CAST(custid AS VARCHAR) || '@example.com' AS mailid,
       CASE WHEN regexp_replace(profession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('Police officer', 'Politician', 'Judge') THEN 'Government' WHEN regexp_replace(profession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('Automotive mechanic', 'Economist', 'Loan officer') THEN 'Worker' WHEN regexp_replace(profession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('Psychologist', 'Veterinarian', 'Doctor') THEN 'Medical' WHEN regexp_replace(profession, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IN ('Civil engineer', 'Computer hardware engineer', 'Engineering technician') THEN 'Engineering' ELSE 'Others' END AS cat, conflicts
FROM named
