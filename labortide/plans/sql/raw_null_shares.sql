-- Share of null cells in every column of every raw table.
SELECT 'wage_estimates' AS table_name, 'source_file' AS column_name, CASE WHEN count(*) > 0 THEN count_if("source_file" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'AREA' AS column_name, CASE WHEN count(*) > 0 THEN count_if("AREA" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'AREA_TITLE' AS column_name, CASE WHEN count(*) > 0 THEN count_if("AREA_TITLE" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'AREA_TYPE' AS column_name, CASE WHEN count(*) > 0 THEN count_if("AREA_TYPE" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'PRIM_STATE' AS column_name, CASE WHEN count(*) > 0 THEN count_if("PRIM_STATE" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'NAICS' AS column_name, CASE WHEN count(*) > 0 THEN count_if("NAICS" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'NAICS_TITLE' AS column_name, CASE WHEN count(*) > 0 THEN count_if("NAICS_TITLE" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'I_GROUP' AS column_name, CASE WHEN count(*) > 0 THEN count_if("I_GROUP" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'OWN_CODE' AS column_name, CASE WHEN count(*) > 0 THEN count_if("OWN_CODE" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'OCC_CODE' AS column_name, CASE WHEN count(*) > 0 THEN count_if("OCC_CODE" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'OCC_TITLE' AS column_name, CASE WHEN count(*) > 0 THEN count_if("OCC_TITLE" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'O_GROUP' AS column_name, CASE WHEN count(*) > 0 THEN count_if("O_GROUP" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'TOT_EMP' AS column_name, CASE WHEN count(*) > 0 THEN count_if("TOT_EMP" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'EMP_PRSE' AS column_name, CASE WHEN count(*) > 0 THEN count_if("EMP_PRSE" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'JOBS_1000' AS column_name, CASE WHEN count(*) > 0 THEN count_if("JOBS_1000" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'LOC_QUOTIENT' AS column_name, CASE WHEN count(*) > 0 THEN count_if("LOC_QUOTIENT" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'PCT_TOTAL' AS column_name, CASE WHEN count(*) > 0 THEN count_if("PCT_TOTAL" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'H_MEAN' AS column_name, CASE WHEN count(*) > 0 THEN count_if("H_MEAN" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'A_MEAN' AS column_name, CASE WHEN count(*) > 0 THEN count_if("A_MEAN" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'MEAN_PRSE' AS column_name, CASE WHEN count(*) > 0 THEN count_if("MEAN_PRSE" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'H_PCT10' AS column_name, CASE WHEN count(*) > 0 THEN count_if("H_PCT10" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'H_PCT25' AS column_name, CASE WHEN count(*) > 0 THEN count_if("H_PCT25" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'H_MEDIAN' AS column_name, CASE WHEN count(*) > 0 THEN count_if("H_MEDIAN" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'H_PCT75' AS column_name, CASE WHEN count(*) > 0 THEN count_if("H_PCT75" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'H_PCT90' AS column_name, CASE WHEN count(*) > 0 THEN count_if("H_PCT90" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'A_PCT10' AS column_name, CASE WHEN count(*) > 0 THEN count_if("A_PCT10" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'A_PCT25' AS column_name, CASE WHEN count(*) > 0 THEN count_if("A_PCT25" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'A_MEDIAN' AS column_name, CASE WHEN count(*) > 0 THEN count_if("A_MEDIAN" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'A_PCT75' AS column_name, CASE WHEN count(*) > 0 THEN count_if("A_PCT75" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'A_PCT90' AS column_name, CASE WHEN count(*) > 0 THEN count_if("A_PCT90" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'ANNUAL' AS column_name, CASE WHEN count(*) > 0 THEN count_if("ANNUAL" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'wage_estimates' AS table_name, 'HOURLY' AS column_name, CASE WHEN count(*) > 0 THEN count_if("HOURLY" IS NULL) / count(*) END AS null_share FROM wage_estimates
UNION ALL
SELECT 'model_catalog' AS table_name, 'model' AS column_name, CASE WHEN count(*) > 0 THEN count_if("model" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'organization' AS column_name, CASE WHEN count(*) > 0 THEN count_if("organization" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'domain' AS column_name, CASE WHEN count(*) > 0 THEN count_if("domain" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'task' AS column_name, CASE WHEN count(*) > 0 THEN count_if("task" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'publication_date' AS column_name, CASE WHEN count(*) > 0 THEN count_if("publication_date" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'model_accessibility' AS column_name, CASE WHEN count(*) > 0 THEN count_if("model_accessibility" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'organization_categorization' AS column_name, CASE WHEN count(*) > 0 THEN count_if("organization_categorization" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'open_model_weights' AS column_name, CASE WHEN count(*) > 0 THEN count_if("open_model_weights" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'parameters' AS column_name, CASE WHEN count(*) > 0 THEN count_if("parameters" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'training_compute_flop' AS column_name, CASE WHEN count(*) > 0 THEN count_if("training_compute_flop" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'model_catalog' AS table_name, 'notability_criteria' AS column_name, CASE WHEN count(*) > 0 THEN count_if("notability_criteria" IS NULL) / count(*) END AS null_share FROM model_catalog
UNION ALL
SELECT 'postings_by_sector' AS table_name, 'row_no' AS column_name, CASE WHEN count(*) > 0 THEN count_if("row_no" IS NULL) / count(*) END AS null_share FROM postings_by_sector
UNION ALL
SELECT 'postings_by_sector' AS table_name, 'date' AS column_name, CASE WHEN count(*) > 0 THEN count_if("date" IS NULL) / count(*) END AS null_share FROM postings_by_sector
UNION ALL
SELECT 'postings_by_sector' AS table_name, 'market' AS column_name, CASE WHEN count(*) > 0 THEN count_if("market" IS NULL) / count(*) END AS null_share FROM postings_by_sector
UNION ALL
SELECT 'postings_by_sector' AS table_name, 'display_name' AS column_name, CASE WHEN count(*) > 0 THEN count_if("display_name" IS NULL) / count(*) END AS null_share FROM postings_by_sector
UNION ALL
SELECT 'postings_by_sector' AS table_name, 'variable' AS column_name, CASE WHEN count(*) > 0 THEN count_if("variable" IS NULL) / count(*) END AS null_share FROM postings_by_sector
UNION ALL
SELECT 'postings_by_sector' AS table_name, 'postings_index' AS column_name, CASE WHEN count(*) > 0 THEN count_if("postings_index" IS NULL) / count(*) END AS null_share FROM postings_by_sector
UNION ALL
SELECT 'postings_aggregate' AS table_name, 'date' AS column_name, CASE WHEN count(*) > 0 THEN count_if("date" IS NULL) / count(*) END AS null_share FROM postings_aggregate
UNION ALL
SELECT 'postings_aggregate' AS table_name, 'market' AS column_name, CASE WHEN count(*) > 0 THEN count_if("market" IS NULL) / count(*) END AS null_share FROM postings_aggregate
UNION ALL
SELECT 'postings_aggregate' AS table_name, 'variable' AS column_name, CASE WHEN count(*) > 0 THEN count_if("variable" IS NULL) / count(*) END AS null_share FROM postings_aggregate
UNION ALL
SELECT 'postings_aggregate' AS table_name, 'postings_index_sa' AS column_name, CASE WHEN count(*) > 0 THEN count_if("postings_index_sa" IS NULL) / count(*) END AS null_share FROM postings_aggregate
UNION ALL
SELECT 'postings_aggregate' AS table_name, 'postings_index_nsa' AS column_name, CASE WHEN count(*) > 0 THEN count_if("postings_index_nsa" IS NULL) / count(*) END AS null_share FROM postings_aggregate
UNION ALL
SELECT 'sector_titles' AS table_name, 'row_no' AS column_name, CASE WHEN count(*) > 0 THEN count_if("row_no" IS NULL) / count(*) END AS null_share FROM sector_titles
UNION ALL
SELECT 'sector_titles' AS table_name, 'sector' AS column_name, CASE WHEN count(*) > 0 THEN count_if("sector" IS NULL) / count(*) END AS null_share FROM sector_titles
UNION ALL
SELECT 'sector_titles' AS table_name, 'job_titles' AS column_name, CASE WHEN count(*) > 0 THEN count_if("job_titles" IS NULL) / count(*) END AS null_share FROM sector_titles
