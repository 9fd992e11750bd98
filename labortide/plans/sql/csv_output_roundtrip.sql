-- The release timeline written as header CSV and read back: the same rows.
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
ORDER BY publication_date
