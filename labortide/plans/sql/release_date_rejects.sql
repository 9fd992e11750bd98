-- Catalog rows the timeline drops, unchanged, with why: missing, invalid,
-- before_range or after_range.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(publication_date, '%Y-%m-%d') AS DATE) END AS pub_date
    FROM model_catalog
), reasoned AS (
    SELECT *,
        CASE WHEN publication_date IS NULL THEN 'missing'
             WHEN pub_date IS NULL THEN 'invalid'
             WHEN pub_date < DATE '2020-01-01' THEN 'before_range'
             WHEN pub_date > DATE '2026-05-01' THEN 'after_range' END AS reason
    FROM parsed
)
SELECT model, organization, domain, task, publication_date, model_accessibility,
    organization_categorization, open_model_weights, parameters, training_compute_flop,
    notability_criteria, reason
FROM reasoned
WHERE reason IS NOT NULL
