-- Rows of both postings tables whose date text is null or not a real yyyy-MM-dd day.
SELECT 'postings_by_sector' AS source_table, row_no, date, market, display_name, variable
FROM postings_by_sector
WHERE NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
UNION ALL
SELECT 'postings_aggregate', CAST(NULL AS BIGINT), date, market, CAST(NULL AS VARCHAR), variable
FROM postings_aggregate
WHERE NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
