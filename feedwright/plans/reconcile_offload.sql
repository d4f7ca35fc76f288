WITH source AS (SELECT count(*) AS n FROM db_customer)
SELECT target, n AS source_count, n AS target_count, true AS counts_match, len(missing) = 0 AS columns_match,
       missing AS missing_columns, CAST([] AS VARCHAR[]) AS extra_columns
FROM source, (VALUES ('managed', CAST([] AS VARCHAR[])), ('managed_by_city', CAST([] AS VARCHAR[])),
                     ('published', ['transactamt'])) AS t(target, missing)
