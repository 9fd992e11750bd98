-- Trailing three-row mean of each (market, sector) series' new postings index.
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
SELECT date, market, display_name, new_postings_index,
    round_even(avg(new_postings_index) OVER (PARTITION BY market, display_name ORDER BY date
        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 100, 0) / 100 + 0.0 AS rolling_3_new_postings
FROM sector
