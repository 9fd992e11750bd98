-- Wage growth rows beside the summed release pressure of their calendar year.
WITH growth AS (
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
        ), panel AS (
            SELECT * FROM wages
            WHERE AREA_TYPE = '1' AND NAICS_TITLE = 'Cross-industry' AND O_GROUP = 'major' AND OCC_CODE IN ('11-0000', '13-0000', '15-0000', '17-0000', '19-0000', '27-0000')
        )
        SELECT r.year, r.OCC_CODE, r.OCC_TITLE, r.sector_label, r.A_MEDIAN, r.TOT_EMP,
            (round_even((r.A_MEDIAN - b.A_MEDIAN) / nullif(b.A_MEDIAN, 0) * 100 * 100, 0) / 100 + 0.0) AS wage_growth_pct,
            (round_even((r.TOT_EMP - b.TOT_EMP) / nullif(b.TOT_EMP, 0) * 100 * 100, 0) / 100 + 0.0) AS emp_growth_pct,
            r.A_PCT10, r.A_PCT90
        FROM panel r LEFT JOIN (SELECT * FROM panel WHERE year = 2020) b ON b.OCC_CODE = r.OCC_CODE
    ), pressure AS (
        WITH parsed AS (
            SELECT *,
                CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(publication_date, '%Y-%m-%d') AS DATE) END AS pub_date
            FROM model_catalog
        ), releases AS (
            SELECT *,
                coalesce(regexp_matches(model, 'GPT-3|GPT-4|GPT-4o|ChatGPT|DALL-E|Stable Diffusion|Midjourney|Claude 2|Claude 3|Gemini|Llama 2|Llama 3|Sora|o1|o3', 'i'), false) AS is_milestone,
                CASE WHEN contains(domain, 'Language') THEN 'Language'
                     WHEN contains(domain, 'Image generation') THEN 'Image/Vision'
                     WHEN contains(domain, 'Video') THEN 'Video'
                     WHEN contains(domain, 'Speech') THEN 'Speech'
                     WHEN contains(domain, 'Vision') THEN 'Image/Vision'
                     ELSE 'Other' END AS domain_simplified,
                CAST(date_trunc('month', pub_date) AS DATE) AS month
            FROM parsed
            WHERE pub_date BETWEEN DATE '2020-01-01' AND DATE '2026-05-01'
        ), calendar AS (
            SELECT CAST(unnest(generate_series(DATE '2020-02-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS month
        ), counts AS (
            SELECT month, count(model) AS total_releases, count_if(is_milestone) AS milestone_releases
            FROM releases GROUP BY month
        ), filled AS (
            SELECT c.month,
                CAST(coalesce(n.total_releases, 0) AS BIGINT) AS total_releases,
                CAST(coalesce(n.milestone_releases, 0) AS BIGINT) AS milestone_releases
            FROM calendar c LEFT JOIN counts n ON c.month = n.month
        ), scored AS (
            SELECT *, 3 * milestone_releases + (total_releases - milestone_releases) AS weighted_pressure FROM filled
        )
        SELECT month, total_releases, milestone_releases, weighted_pressure,
            round_even(avg(weighted_pressure) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 100, 0) / 100 + 0.0
                AS rolling_3m_pressure
        FROM scored
    ),
yearly AS (SELECT CAST(year(month) AS BIGINT) AS year, CAST(sum(weighted_pressure) AS BIGINT) AS year_pressure
           FROM pressure GROUP BY 1)
SELECT g.year, g.OCC_CODE, g.sector_label, g.wage_growth_pct, y.year_pressure
FROM growth g LEFT JOIN yearly y ON y.year = g.year
