SELECT CASE WHEN regexp_full_match(trim(substr(line, 1, 3)), '[0-9]+') THEN CAST(trim(substr(line, 1, 3)) AS INTEGER) END AS id,
       trim(substr(line, 4, 10)) AS name,
       CASE WHEN regexp_full_match(trim(substr(line, 14, 2)), '[0-9]+') THEN CAST(trim(substr(line, 14, 2)) AS INTEGER) END AS age
FROM fixed_width_feed WHERE line <> ''
