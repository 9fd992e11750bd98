-- Wide daily new and total postings index for every delivered sector: per
-- (date, market, sector) the first non-null value by row_no of each variable.
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
    FROM postings_by_sector
), cells AS (
    SELECT day AS date, market, display_name,
        arg_min(postings_index, row_no) FILTER (WHERE variable = 'new postings' AND postings_index IS NOT NULL) AS new_postings_index,
        arg_min(postings_index, row_no) FILTER (WHERE variable = 'total postings' AND postings_index IS NOT NULL) AS total_postings_index
    FROM dated
    WHERE day IS NOT NULL
    GROUP BY day, market, display_name
)
SELECT * FROM cells
WHERE new_postings_index IS NOT NULL OR total_postings_index IS NOT NULL
