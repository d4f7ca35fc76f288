SELECT *, len(errors) = 0 AS valid FROM (
  SELECT *, list_filter([
      CASE WHEN (CASE WHEN regexp_full_match(dt, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(TRY_STRPTIME(dt, '%m-%d-%Y') AS DATE) END) IS NULL THEN 'bad_date' END,
      CASE WHEN cid IS NULL THEN 'null_cid' END,
      CASE WHEN amt IS NULL OR isnan(amt) THEN 'bad_amount' END,
      CASE WHEN transtype IS NULL OR transtype NOT IN ('cash', 'credit') THEN 'bad_transtype' END,
      CASE WHEN category IS NULL THEN 'null_category' END], lambda x: x IS NOT NULL) AS errors
  FROM txns)
