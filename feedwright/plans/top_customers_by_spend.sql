SELECT CAST(row_number() OVER (ORDER BY total_amt DESC NULLS LAST, cid ASC) AS INTEGER) AS rank, cid, total_amt
FROM (SELECT cid, CAST(sum(amt) AS DOUBLE) AS total_amt FROM txns WHERE cid IS NOT NULL GROUP BY cid)
ORDER BY rank LIMIT 10
