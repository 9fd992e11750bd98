-- National new-postings rows, every one kept; an invalid date becomes null.
WITH national AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
        market, postings_index_sa AS new_postings_SA, postings_index_nsa AS new_postings_NSA
    FROM postings_aggregate
    WHERE variable = 'new postings'
)
SELECT * FROM national
