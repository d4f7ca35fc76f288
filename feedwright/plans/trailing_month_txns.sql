SELECT * FROM txns WHERE (CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(dt, '%m-%d-%Y') AS DATE) END) BETWEEN DATE '2025-05-30' AND DATE '2025-06-30'
