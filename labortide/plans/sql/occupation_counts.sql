-- Rows and distinct occupation codes per workbook year 2019-2024 and area type,
-- every pair included (0 when empty).
WITH rows AS (
    SELECT CAST(regexp_extract(source_file, 'all_data_M_([0-9]{4})\.xlsx', 1) AS BIGINT) AS year,
        regexp_replace(AREA_TYPE, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS AREA_TYPE, regexp_replace(OCC_CODE, '^[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS OCC_CODE
    FROM wage_estimates
), years AS (
    SELECT CAST(unnest([2019, 2020, 2021, 2022, 2023, 2024]) AS BIGINT) AS year
), types AS (
    SELECT DISTINCT AREA_TYPE FROM rows
), counts AS (
    SELECT year, AREA_TYPE, count(*) AS row_count, count(DISTINCT OCC_CODE) AS distinct_occupations
    FROM rows GROUP BY year, AREA_TYPE
)
SELECT y.year, t.AREA_TYPE, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count,
    CAST(coalesce(c.distinct_occupations, 0) AS BIGINT) AS distinct_occupations
FROM years y CROSS JOIN types t
LEFT JOIN counts c ON c.year = y.year AND c.AREA_TYPE IS NOT DISTINCT FROM t.AREA_TYPE
