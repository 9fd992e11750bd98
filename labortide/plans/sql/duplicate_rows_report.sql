-- Rows, distinct rows (all columns but row_no) and repeats per raw table.
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM (
SELECT 'wage_estimates' AS table_name, (SELECT count(*) FROM wage_estimates) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM wage_estimates)) AS distinct_rows
UNION ALL
SELECT 'model_catalog' AS table_name, (SELECT count(*) FROM model_catalog) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM model_catalog)) AS distinct_rows
UNION ALL
SELECT 'postings_by_sector' AS table_name, (SELECT count(*) FROM postings_by_sector) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM postings_by_sector)) AS distinct_rows
UNION ALL
SELECT 'postings_aggregate' AS table_name, (SELECT count(*) FROM postings_aggregate) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM postings_aggregate)) AS distinct_rows
UNION ALL
SELECT 'sector_titles' AS table_name, (SELECT count(*) FROM sector_titles) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM sector_titles)) AS distinct_rows
)
