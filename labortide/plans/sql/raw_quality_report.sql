-- Rows, valid date range and sparse columns (above 15% nulls) per raw table.
SELECT 'wage_estimates' AS table_name, count(*) AS row_count, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("ANNUAL" IS NULL) / count(*) > 0.15 THEN 'ANNUAL:' || printf('%.1f', round_even(count_if("ANNUAL" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("AREA" IS NULL) / count(*) > 0.15 THEN 'AREA:' || printf('%.1f', round_even(count_if("AREA" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("AREA_TITLE" IS NULL) / count(*) > 0.15 THEN 'AREA_TITLE:' || printf('%.1f', round_even(count_if("AREA_TITLE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("AREA_TYPE" IS NULL) / count(*) > 0.15 THEN 'AREA_TYPE:' || printf('%.1f', round_even(count_if("AREA_TYPE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_MEAN" IS NULL) / count(*) > 0.15 THEN 'A_MEAN:' || printf('%.1f', round_even(count_if("A_MEAN" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_MEDIAN" IS NULL) / count(*) > 0.15 THEN 'A_MEDIAN:' || printf('%.1f', round_even(count_if("A_MEDIAN" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT10" IS NULL) / count(*) > 0.15 THEN 'A_PCT10:' || printf('%.1f', round_even(count_if("A_PCT10" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT25" IS NULL) / count(*) > 0.15 THEN 'A_PCT25:' || printf('%.1f', round_even(count_if("A_PCT25" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT75" IS NULL) / count(*) > 0.15 THEN 'A_PCT75:' || printf('%.1f', round_even(count_if("A_PCT75" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT90" IS NULL) / count(*) > 0.15 THEN 'A_PCT90:' || printf('%.1f', round_even(count_if("A_PCT90" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("EMP_PRSE" IS NULL) / count(*) > 0.15 THEN 'EMP_PRSE:' || printf('%.1f', round_even(count_if("EMP_PRSE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("HOURLY" IS NULL) / count(*) > 0.15 THEN 'HOURLY:' || printf('%.1f', round_even(count_if("HOURLY" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("H_MEAN" IS NULL) / count(*) > 0.15 THEN 'H_MEAN:' || printf('%.1f', round_even(count_if("H_MEAN" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("H_MEDIAN" IS NULL) / count(*) > 0.15 THEN 'H_MEDIAN:' || printf('%.1f', round_even(count_if("H_MEDIAN" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("H_PCT10" IS NULL) / count(*) > 0.15 THEN 'H_PCT10:' || printf('%.1f', round_even(count_if("H_PCT10" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("H_PCT25" IS NULL) / count(*) > 0.15 THEN 'H_PCT25:' || printf('%.1f', round_even(count_if("H_PCT25" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("H_PCT75" IS NULL) / count(*) > 0.15 THEN 'H_PCT75:' || printf('%.1f', round_even(count_if("H_PCT75" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("H_PCT90" IS NULL) / count(*) > 0.15 THEN 'H_PCT90:' || printf('%.1f', round_even(count_if("H_PCT90" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("I_GROUP" IS NULL) / count(*) > 0.15 THEN 'I_GROUP:' || printf('%.1f', round_even(count_if("I_GROUP" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("JOBS_1000" IS NULL) / count(*) > 0.15 THEN 'JOBS_1000:' || printf('%.1f', round_even(count_if("JOBS_1000" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("LOC_QUOTIENT" IS NULL) / count(*) > 0.15 THEN 'LOC_QUOTIENT:' || printf('%.1f', round_even(count_if("LOC_QUOTIENT" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("MEAN_PRSE" IS NULL) / count(*) > 0.15 THEN 'MEAN_PRSE:' || printf('%.1f', round_even(count_if("MEAN_PRSE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("NAICS" IS NULL) / count(*) > 0.15 THEN 'NAICS:' || printf('%.1f', round_even(count_if("NAICS" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("NAICS_TITLE" IS NULL) / count(*) > 0.15 THEN 'NAICS_TITLE:' || printf('%.1f', round_even(count_if("NAICS_TITLE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("OCC_CODE" IS NULL) / count(*) > 0.15 THEN 'OCC_CODE:' || printf('%.1f', round_even(count_if("OCC_CODE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("OCC_TITLE" IS NULL) / count(*) > 0.15 THEN 'OCC_TITLE:' || printf('%.1f', round_even(count_if("OCC_TITLE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("OWN_CODE" IS NULL) / count(*) > 0.15 THEN 'OWN_CODE:' || printf('%.1f', round_even(count_if("OWN_CODE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("O_GROUP" IS NULL) / count(*) > 0.15 THEN 'O_GROUP:' || printf('%.1f', round_even(count_if("O_GROUP" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("PCT_TOTAL" IS NULL) / count(*) > 0.15 THEN 'PCT_TOTAL:' || printf('%.1f', round_even(count_if("PCT_TOTAL" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("PRIM_STATE" IS NULL) / count(*) > 0.15 THEN 'PRIM_STATE:' || printf('%.1f', round_even(count_if("PRIM_STATE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("TOT_EMP" IS NULL) / count(*) > 0.15 THEN 'TOT_EMP:' || printf('%.1f', round_even(count_if("TOT_EMP" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("source_file" IS NULL) / count(*) > 0.15 THEN 'source_file:' || printf('%.1f', round_even(count_if("source_file" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns
FROM wage_estimates
UNION ALL
SELECT 'model_catalog' AS table_name, count(*) AS row_count, min(CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(publication_date, '%Y-%m-%d') AS DATE) END) AS min_date, max(CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(publication_date, '%Y-%m-%d') AS DATE) END) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("domain" IS NULL) / count(*) > 0.15 THEN 'domain:' || printf('%.1f', round_even(count_if("domain" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("model" IS NULL) / count(*) > 0.15 THEN 'model:' || printf('%.1f', round_even(count_if("model" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("model_accessibility" IS NULL) / count(*) > 0.15 THEN 'model_accessibility:' || printf('%.1f', round_even(count_if("model_accessibility" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("notability_criteria" IS NULL) / count(*) > 0.15 THEN 'notability_criteria:' || printf('%.1f', round_even(count_if("notability_criteria" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("open_model_weights" IS NULL) / count(*) > 0.15 THEN 'open_model_weights:' || printf('%.1f', round_even(count_if("open_model_weights" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("organization" IS NULL) / count(*) > 0.15 THEN 'organization:' || printf('%.1f', round_even(count_if("organization" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("organization_categorization" IS NULL) / count(*) > 0.15 THEN 'organization_categorization:' || printf('%.1f', round_even(count_if("organization_categorization" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("parameters" IS NULL) / count(*) > 0.15 THEN 'parameters:' || printf('%.1f', round_even(count_if("parameters" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("publication_date" IS NULL) / count(*) > 0.15 THEN 'publication_date:' || printf('%.1f', round_even(count_if("publication_date" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("task" IS NULL) / count(*) > 0.15 THEN 'task:' || printf('%.1f', round_even(count_if("task" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("training_compute_flop" IS NULL) / count(*) > 0.15 THEN 'training_compute_flop:' || printf('%.1f', round_even(count_if("training_compute_flop" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns
FROM model_catalog
UNION ALL
SELECT 'postings_by_sector' AS table_name, count(*) AS row_count, min(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS min_date, max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("date" IS NULL) / count(*) > 0.15 THEN 'date:' || printf('%.1f', round_even(count_if("date" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("display_name" IS NULL) / count(*) > 0.15 THEN 'display_name:' || printf('%.1f', round_even(count_if("display_name" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("market" IS NULL) / count(*) > 0.15 THEN 'market:' || printf('%.1f', round_even(count_if("market" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("postings_index" IS NULL) / count(*) > 0.15 THEN 'postings_index:' || printf('%.1f', round_even(count_if("postings_index" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("row_no" IS NULL) / count(*) > 0.15 THEN 'row_no:' || printf('%.1f', round_even(count_if("row_no" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("variable" IS NULL) / count(*) > 0.15 THEN 'variable:' || printf('%.1f', round_even(count_if("variable" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns
FROM postings_by_sector
UNION ALL
SELECT 'postings_aggregate' AS table_name, count(*) AS row_count, min(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS min_date, max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("date" IS NULL) / count(*) > 0.15 THEN 'date:' || printf('%.1f', round_even(count_if("date" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("market" IS NULL) / count(*) > 0.15 THEN 'market:' || printf('%.1f', round_even(count_if("market" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("postings_index_nsa" IS NULL) / count(*) > 0.15 THEN 'postings_index_nsa:' || printf('%.1f', round_even(count_if("postings_index_nsa" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("postings_index_sa" IS NULL) / count(*) > 0.15 THEN 'postings_index_sa:' || printf('%.1f', round_even(count_if("postings_index_sa" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("variable" IS NULL) / count(*) > 0.15 THEN 'variable:' || printf('%.1f', round_even(count_if("variable" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns
FROM postings_aggregate
UNION ALL
SELECT 'sector_titles' AS table_name, count(*) AS row_count, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("job_titles" IS NULL) / count(*) > 0.15 THEN 'job_titles:' || printf('%.1f', round_even(count_if("job_titles" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("row_no" IS NULL) / count(*) > 0.15 THEN 'row_no:' || printf('%.1f', round_even(count_if("row_no" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("sector" IS NULL) / count(*) > 0.15 THEN 'sector:' || printf('%.1f', round_even(count_if("sector" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns
FROM sector_titles
