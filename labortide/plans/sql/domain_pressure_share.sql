-- Each simplified domain's percent of its month's weighted pressure (null for a month
-- without releases), over the gap-free per-domain calendar.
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
), keyed AS (
    SELECT * FROM releases
), series AS (
    SELECT DISTINCT domain_simplified FROM keyed
), counts AS (
    SELECT domain_simplified, month, count(model) AS total_releases, count_if(is_milestone) AS milestone_releases
    FROM keyed GROUP BY domain_simplified, month
), filled AS (
    SELECT s.domain_simplified, c.month,
        CAST(coalesce(n.total_releases, 0) AS BIGINT) AS total_releases,
        CAST(coalesce(n.milestone_releases, 0) AS BIGINT) AS milestone_releases
    FROM series s CROSS JOIN calendar c
    LEFT JOIN counts n ON n.domain_simplified IS NOT DISTINCT FROM s.domain_simplified AND n.month = c.month
), scored AS (
    SELECT *, 3 * milestone_releases + (total_releases - milestone_releases) AS weighted_pressure FROM filled
), totals AS (
    SELECT month, domain_simplified, weighted_pressure,
        CAST(sum(weighted_pressure) OVER (PARTITION BY month) AS BIGINT) AS month_pressure
    FROM scored
)
SELECT month, domain_simplified, weighted_pressure, month_pressure,
    CASE WHEN month_pressure <> 0
         THEN round_even((CAST(weighted_pressure AS DOUBLE) * 100.0) / month_pressure * 100, 0) / 100 + 0.0 END AS share_pct
FROM totals
