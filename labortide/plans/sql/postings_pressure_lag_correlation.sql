-- Correlation of each sector series' monthly new-postings mean with the weighted
-- release pressure 0..6 months earlier; null below 3 months or for a constant side.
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
), monthly AS (
    SELECT market, display_name, CAST(date_trunc('month', date) AS DATE) AS month,
        count(new_postings_index) AS new_days,
        avg(new_postings_index) AS mean_new_postings_index,
        count(total_postings_index) AS total_days,
        avg(total_postings_index) AS mean_total_postings_index
    FROM sector
    GROUP BY market, display_name, CAST(date_trunc('month', date) AS DATE)
),
parsed AS (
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
), lagged AS (
    SELECT lag_months, CAST(month + to_months(lag_months) AS DATE) AS month,
        CAST(weighted_pressure AS DOUBLE) AS pressure
    FROM scored, (SELECT unnest(range(0, 7)) AS lag_months)
), stats AS (
    SELECT m.market, m.display_name, l.lag_months,
        count(*) AS n_months,
        corr(m.mean_new_postings_index, l.pressure) AS c,
        min(m.mean_new_postings_index) < max(m.mean_new_postings_index) AS x_varies,
        min(l.pressure) < max(l.pressure) AS y_varies
    FROM monthly m JOIN lagged l ON m.month = l.month
    WHERE m.mean_new_postings_index IS NOT NULL
    GROUP BY m.market, m.display_name, l.lag_months
)
SELECT market, display_name, CAST(lag_months AS BIGINT) AS lag_months, n_months,
    CASE WHEN n_months >= 3 AND x_varies AND y_varies THEN c END AS correlation
FROM stats
