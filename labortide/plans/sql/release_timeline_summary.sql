-- One row over the release timeline: rows, milestones, first and last date.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(publication_date, '%Y-%m-%d') AS DATE) END AS pub_date
    FROM model_catalog
), releases AS (
    SELECT pub_date,
        coalesce(regexp_matches(model, 'GPT-3|GPT-4|GPT-4o|ChatGPT|DALL-E|Stable Diffusion|Midjourney|Claude 2|Claude 3|Gemini|Llama 2|Llama 3|Sora|o1|o3', 'i'), false) AS is_milestone
    FROM parsed
    WHERE pub_date BETWEEN DATE '2020-01-01' AND DATE '2026-05-01'
)
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(is_milestone) AS BIGINT) AS milestones,
    min(pub_date) AS min_date, max(pub_date) AS max_date
FROM releases
