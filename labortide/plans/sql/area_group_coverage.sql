-- Per year, area type and major group: distinct areas reporting the group and
-- distinct areas reporting it with a median wage.
WITH scanned AS (
    SELECT *, CAST(regexp_extract(source_file, 'all_data_M_([0-9]{4})\.xlsx', 1) AS BIGINT) AS year
    FROM wage_estimates
    WHERE source_file IN ('all_data_M_2020.xlsx', 'all_data_M_2021.xlsx', 'all_data_M_2022.xlsx',
                          'all_data_M_2023.xlsx', 'all_data_M_2024.xlsx')
), trimmed AS (
    SELECT year, OCC_TITLE,
        regexp_replace(AREA, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS AREA, regexp_replace(AREA_TYPE, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS AREA_TYPE,
        regexp_replace(NAICS, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS NAICS, regexp_replace(NAICS_TITLE, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS NAICS_TITLE,
        regexp_replace(OWN_CODE, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS OWN_CODE, regexp_replace(OCC_CODE, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS OCC_CODE,
        regexp_replace(O_GROUP, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS O_GROUP,
        regexp_replace(TOT_EMP, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t_TOT_EMP, regexp_replace(A_MEDIAN, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t_A_MEDIAN,
        regexp_replace(A_MEAN, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t_A_MEAN, regexp_replace(A_PCT10, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t_A_PCT10,
        regexp_replace(A_PCT25, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t_A_PCT25, regexp_replace(A_PCT75, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t_A_PCT75,
        regexp_replace(A_PCT90, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t_A_PCT90, regexp_replace(H_MEDIAN, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS t_H_MEDIAN
    FROM scanned
), wages AS (
    SELECT year, AREA, AREA_TYPE, NAICS, NAICS_TITLE, OWN_CODE, OCC_CODE, O_GROUP, OCC_TITLE,
        CASE WHEN regexp_full_match(t_TOT_EMP, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_TOT_EMP AS DOUBLE) END AS TOT_EMP,
        CASE WHEN regexp_full_match(t_A_MEDIAN, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_A_MEDIAN AS DOUBLE) END AS A_MEDIAN,
        CASE WHEN regexp_full_match(t_A_MEAN, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_A_MEAN AS DOUBLE) END AS A_MEAN,
        CASE WHEN regexp_full_match(t_A_PCT10, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_A_PCT10 AS DOUBLE) END AS A_PCT10,
        CASE WHEN regexp_full_match(t_A_PCT25, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_A_PCT25 AS DOUBLE) END AS A_PCT25,
        CASE WHEN regexp_full_match(t_A_PCT75, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_A_PCT75 AS DOUBLE) END AS A_PCT75,
        CASE WHEN regexp_full_match(t_A_PCT90, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_A_PCT90 AS DOUBLE) END AS A_PCT90,
        CASE WHEN regexp_full_match(t_H_MEDIAN, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_H_MEDIAN AS DOUBLE) END AS H_MEDIAN,
        CASE OCC_CODE WHEN '11-0000' THEN 'Management' WHEN '13-0000' THEN 'Business & Finance'
            WHEN '15-0000' THEN 'Tech & Computing' WHEN '17-0000' THEN 'Engineering'
            WHEN '19-0000' THEN 'Science & Research' WHEN '27-0000' THEN 'Arts & Media' END AS sector_label
    FROM trimmed
)
SELECT year, AREA_TYPE, OCC_CODE, sector_label,
    count(DISTINCT AREA) AS areas,
    count(DISTINCT CASE WHEN A_MEDIAN IS NOT NULL THEN AREA END) AS areas_with_median
FROM wages WHERE NAICS_TITLE = 'Cross-industry' AND O_GROUP = 'major' AND OCC_CODE IN ('11-0000', '13-0000', '15-0000', '17-0000', '19-0000', '27-0000')
GROUP BY year, AREA_TYPE, OCC_CODE, sector_label
