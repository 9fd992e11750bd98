-- Per workbook year and measure: cells that are numbers, each sentinel, junk or null.
WITH long AS (
    SELECT source_file, 'TOT_EMP' AS measure, TOT_EMP AS value FROM wage_estimates
    UNION ALL
    SELECT source_file, 'A_MEDIAN' AS measure, A_MEDIAN AS value FROM wage_estimates
    UNION ALL
    SELECT source_file, 'A_MEAN' AS measure, A_MEAN AS value FROM wage_estimates
    UNION ALL
    SELECT source_file, 'A_PCT10' AS measure, A_PCT10 AS value FROM wage_estimates
    UNION ALL
    SELECT source_file, 'A_PCT25' AS measure, A_PCT25 AS value FROM wage_estimates
    UNION ALL
    SELECT source_file, 'A_PCT75' AS measure, A_PCT75 AS value FROM wage_estimates
    UNION ALL
    SELECT source_file, 'A_PCT90' AS measure, A_PCT90 AS value FROM wage_estimates
    UNION ALL
    SELECT source_file, 'H_MEDIAN' AS measure, H_MEDIAN AS value FROM wage_estimates
), cells AS (
    SELECT CAST(regexp_extract(source_file, 'all_data_M_([0-9]{4})\.xlsx', 1) AS BIGINT) AS year,
        measure, regexp_replace(value, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS value
    FROM long
)
SELECT year, measure, CAST(count(*) AS BIGINT) AS n_cells,
    CAST(count_if(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS BIGINT) AS n_number,
    CAST(count_if(value = '#') AS BIGINT) AS n_hash,
    CAST(count_if(value = '*') AS BIGINT) AS n_star,
    CAST(count_if(value = '**') AS BIGINT) AS n_double_star,
    CAST(count_if(value IS NOT NULL AND NOT regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  AND value NOT IN ('#', '*', '**')) AS BIGINT) AS n_junk,
    CAST(count_if(value IS NULL) AS BIGINT) AS n_null
FROM cells GROUP BY year, measure
