-- Quality report after recomputing and writing all six outputs.
WITH release_timeline AS (
        WITH parsed AS (
            SELECT *,
                CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(publication_date, '%Y-%m-%d') AS DATE) END AS pub_date
            FROM model_catalog
        )
        SELECT model, organization, domain, task, pub_date AS publication_date, model_accessibility,
            organization_categorization, open_model_weights,
            coalesce(regexp_matches(model, 'GPT-3|GPT-4|GPT-4o|ChatGPT|DALL-E|Stable Diffusion|Midjourney|Claude 2|Claude 3|Gemini|Llama 2|Llama 3|Sora|o1|o3', 'i'), false) AS is_milestone,
            CASE WHEN contains(domain, 'Language') THEN 'Language'
                 WHEN contains(domain, 'Image generation') THEN 'Image/Vision'
                 WHEN contains(domain, 'Video') THEN 'Video'
                 WHEN contains(domain, 'Speech') THEN 'Speech'
                 WHEN contains(domain, 'Vision') THEN 'Image/Vision'
                 ELSE 'Other' END AS domain_simplified
        FROM parsed
        WHERE pub_date BETWEEN DATE '2020-01-01' AND DATE '2026-05-01'
    ),
wage_panel AS (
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
        SELECT year, OCC_CODE, OCC_TITLE, TOT_EMP, A_MEDIAN, A_MEAN, A_PCT10, A_PCT25, A_PCT75, A_PCT90,
            H_MEDIAN, sector_label
        FROM panel
    ),
sector_postings AS (
        WITH latest AS (
            SELECT sector, arg_max(job_titles, row_no) AS job_titles FROM sector_titles GROUP BY sector
        ), kept(display_name, sector_group, alias) AS (
            VALUES ('Accounting', 'Business & Finance', NULL),
                   ('Marketing', 'Business & Finance', NULL),
                   ('Data & Analytics', 'Tech & Computing', 'Software Development'),
                   ('Software Development', 'Tech & Computing', NULL),
                   ('IT Infrastructure, Operations & Support', 'Tech & Computing', 'IT Operations & Helpdesk'),
                   ('IT Systems & Solutions', 'Tech & Computing', 'IT Operations & Helpdesk'),
                   ('Arts & Entertainment', 'Arts & Media', NULL),
                   ('Media & Communications', 'Arts & Media', NULL),
                   ('Scientific Research & Development', 'Science & Research', NULL),
                   ('Human Resources', 'Management', NULL),
                   ('Project Management', 'Management', NULL)
        ), resolved AS (
            SELECT k.display_name, k.sector_group,
                CASE WHEN d.sector IS NOT NULL THEN d.job_titles WHEN a.sector IS NOT NULL THEN a.job_titles END AS job_titles,
                CASE WHEN d.sector IS NOT NULL THEN 'direct' WHEN a.sector IS NOT NULL THEN 'alias' END AS title_source
            FROM kept k
            LEFT JOIN latest d ON d.sector = k.display_name
            LEFT JOIN latest a ON a.sector = k.alias
        ), dated AS (
            SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
            FROM postings_by_sector
        ), wide AS (
            SELECT day AS date, market, display_name,
                arg_min(postings_index, row_no) FILTER (WHERE variable = 'new postings' AND postings_index IS NOT NULL) AS new_postings_index,
                arg_min(postings_index, row_no) FILTER (WHERE variable = 'total postings' AND postings_index IS NOT NULL) AS total_postings_index
            FROM dated
            WHERE day IS NOT NULL AND display_name IN (SELECT display_name FROM kept)
            GROUP BY day, market, display_name
        ), sector AS (
            SELECT p.date, p.market, p.display_name, p.new_postings_index, p.total_postings_index,
                r.sector_group, r.job_titles
            FROM wide p JOIN resolved r USING (display_name)
            WHERE p.new_postings_index IS NOT NULL OR p.total_postings_index IS NOT NULL
        )
        SELECT * FROM sector
    ),
national_postings AS (
        WITH national AS (
            SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
                market, postings_index_sa AS new_postings_SA, postings_index_nsa AS new_postings_NSA
            FROM postings_aggregate
            WHERE variable = 'new postings'
        )
        SELECT * FROM national
    ),
monthly_pressure AS (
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
wage_growth AS (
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
    )
SELECT 'release_timeline' AS table_name, true AS "exists", count(*) AS row_count, min(publication_date) AS min_date, max(publication_date) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("domain" IS NULL) / count(*) > 0.15 THEN 'domain:' || printf('%.1f', round_even(count_if("domain" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("domain_simplified" IS NULL) / count(*) > 0.15 THEN 'domain_simplified:' || printf('%.1f', round_even(count_if("domain_simplified" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("is_milestone" IS NULL) / count(*) > 0.15 THEN 'is_milestone:' || printf('%.1f', round_even(count_if("is_milestone" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("model" IS NULL) / count(*) > 0.15 THEN 'model:' || printf('%.1f', round_even(count_if("model" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("model_accessibility" IS NULL) / count(*) > 0.15 THEN 'model_accessibility:' || printf('%.1f', round_even(count_if("model_accessibility" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("open_model_weights" IS NULL) / count(*) > 0.15 THEN 'open_model_weights:' || printf('%.1f', round_even(count_if("open_model_weights" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("organization" IS NULL) / count(*) > 0.15 THEN 'organization:' || printf('%.1f', round_even(count_if("organization" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("organization_categorization" IS NULL) / count(*) > 0.15 THEN 'organization_categorization:' || printf('%.1f', round_even(count_if("organization_categorization" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("publication_date" IS NULL) / count(*) > 0.15 THEN 'publication_date:' || printf('%.1f', round_even(count_if("publication_date" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("task" IS NULL) / count(*) > 0.15 THEN 'task:' || printf('%.1f', round_even(count_if("task" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns, true AS all_present
FROM release_timeline
UNION ALL
SELECT 'wage_panel' AS table_name, true AS "exists", count(*) AS row_count, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("A_MEAN" IS NULL) / count(*) > 0.15 THEN 'A_MEAN:' || printf('%.1f', round_even(count_if("A_MEAN" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_MEDIAN" IS NULL) / count(*) > 0.15 THEN 'A_MEDIAN:' || printf('%.1f', round_even(count_if("A_MEDIAN" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT10" IS NULL) / count(*) > 0.15 THEN 'A_PCT10:' || printf('%.1f', round_even(count_if("A_PCT10" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT25" IS NULL) / count(*) > 0.15 THEN 'A_PCT25:' || printf('%.1f', round_even(count_if("A_PCT25" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT75" IS NULL) / count(*) > 0.15 THEN 'A_PCT75:' || printf('%.1f', round_even(count_if("A_PCT75" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT90" IS NULL) / count(*) > 0.15 THEN 'A_PCT90:' || printf('%.1f', round_even(count_if("A_PCT90" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("H_MEDIAN" IS NULL) / count(*) > 0.15 THEN 'H_MEDIAN:' || printf('%.1f', round_even(count_if("H_MEDIAN" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("OCC_CODE" IS NULL) / count(*) > 0.15 THEN 'OCC_CODE:' || printf('%.1f', round_even(count_if("OCC_CODE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("OCC_TITLE" IS NULL) / count(*) > 0.15 THEN 'OCC_TITLE:' || printf('%.1f', round_even(count_if("OCC_TITLE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("TOT_EMP" IS NULL) / count(*) > 0.15 THEN 'TOT_EMP:' || printf('%.1f', round_even(count_if("TOT_EMP" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("sector_label" IS NULL) / count(*) > 0.15 THEN 'sector_label:' || printf('%.1f', round_even(count_if("sector_label" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("year" IS NULL) / count(*) > 0.15 THEN 'year:' || printf('%.1f', round_even(count_if("year" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns, true AS all_present
FROM wage_panel
UNION ALL
SELECT 'sector_postings' AS table_name, true AS "exists", count(*) AS row_count, min(date) AS min_date, max(date) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("date" IS NULL) / count(*) > 0.15 THEN 'date:' || printf('%.1f', round_even(count_if("date" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("display_name" IS NULL) / count(*) > 0.15 THEN 'display_name:' || printf('%.1f', round_even(count_if("display_name" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("job_titles" IS NULL) / count(*) > 0.15 THEN 'job_titles:' || printf('%.1f', round_even(count_if("job_titles" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("market" IS NULL) / count(*) > 0.15 THEN 'market:' || printf('%.1f', round_even(count_if("market" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("new_postings_index" IS NULL) / count(*) > 0.15 THEN 'new_postings_index:' || printf('%.1f', round_even(count_if("new_postings_index" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("sector_group" IS NULL) / count(*) > 0.15 THEN 'sector_group:' || printf('%.1f', round_even(count_if("sector_group" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("total_postings_index" IS NULL) / count(*) > 0.15 THEN 'total_postings_index:' || printf('%.1f', round_even(count_if("total_postings_index" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns, true AS all_present
FROM sector_postings
UNION ALL
SELECT 'national_postings' AS table_name, true AS "exists", count(*) AS row_count, min(date) AS min_date, max(date) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("date" IS NULL) / count(*) > 0.15 THEN 'date:' || printf('%.1f', round_even(count_if("date" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("market" IS NULL) / count(*) > 0.15 THEN 'market:' || printf('%.1f', round_even(count_if("market" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("new_postings_NSA" IS NULL) / count(*) > 0.15 THEN 'new_postings_NSA:' || printf('%.1f', round_even(count_if("new_postings_NSA" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("new_postings_SA" IS NULL) / count(*) > 0.15 THEN 'new_postings_SA:' || printf('%.1f', round_even(count_if("new_postings_SA" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns, true AS all_present
FROM national_postings
UNION ALL
SELECT 'monthly_pressure' AS table_name, true AS "exists", count(*) AS row_count, min(month) AS min_date, max(month) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("milestone_releases" IS NULL) / count(*) > 0.15 THEN 'milestone_releases:' || printf('%.1f', round_even(count_if("milestone_releases" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("month" IS NULL) / count(*) > 0.15 THEN 'month:' || printf('%.1f', round_even(count_if("month" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("rolling_3m_pressure" IS NULL) / count(*) > 0.15 THEN 'rolling_3m_pressure:' || printf('%.1f', round_even(count_if("rolling_3m_pressure" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("total_releases" IS NULL) / count(*) > 0.15 THEN 'total_releases:' || printf('%.1f', round_even(count_if("total_releases" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("weighted_pressure" IS NULL) / count(*) > 0.15 THEN 'weighted_pressure:' || printf('%.1f', round_even(count_if("weighted_pressure" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns, true AS all_present
FROM monthly_pressure
UNION ALL
SELECT 'wage_growth' AS table_name, true AS "exists", count(*) AS row_count, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date,
    nullif(concat_ws(', ', CASE WHEN count_if("A_MEDIAN" IS NULL) / count(*) > 0.15 THEN 'A_MEDIAN:' || printf('%.1f', round_even(count_if("A_MEDIAN" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT10" IS NULL) / count(*) > 0.15 THEN 'A_PCT10:' || printf('%.1f', round_even(count_if("A_PCT10" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("A_PCT90" IS NULL) / count(*) > 0.15 THEN 'A_PCT90:' || printf('%.1f', round_even(count_if("A_PCT90" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("OCC_CODE" IS NULL) / count(*) > 0.15 THEN 'OCC_CODE:' || printf('%.1f', round_even(count_if("OCC_CODE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("OCC_TITLE" IS NULL) / count(*) > 0.15 THEN 'OCC_TITLE:' || printf('%.1f', round_even(count_if("OCC_TITLE" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("TOT_EMP" IS NULL) / count(*) > 0.15 THEN 'TOT_EMP:' || printf('%.1f', round_even(count_if("TOT_EMP" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("emp_growth_pct" IS NULL) / count(*) > 0.15 THEN 'emp_growth_pct:' || printf('%.1f', round_even(count_if("emp_growth_pct" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("sector_label" IS NULL) / count(*) > 0.15 THEN 'sector_label:' || printf('%.1f', round_even(count_if("sector_label" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("wage_growth_pct" IS NULL) / count(*) > 0.15 THEN 'wage_growth_pct:' || printf('%.1f', round_even(count_if("wage_growth_pct" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END, CASE WHEN count_if("year" IS NULL) / count(*) > 0.15 THEN 'year:' || printf('%.1f', round_even(count_if("year" IS NULL) / count(*) * 100 * 10, 0) / 10) || '%' END), '') AS sparse_columns, true AS all_present
FROM wage_growth
