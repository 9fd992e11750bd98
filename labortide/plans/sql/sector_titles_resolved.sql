-- Example titles of the eleven kept sectors: the newest own entry, else the
-- alias's newest entry, else null; aliases do not chain.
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
)
SELECT display_name, job_titles, title_source FROM resolved
