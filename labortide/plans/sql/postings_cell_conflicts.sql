-- Postings cells (date, market, sector, variable as text) delivered more than once.
SELECT date, market, display_name, variable, count(*) AS rows,
    count(DISTINCT postings_index) AS distinct_values,
    arg_min(postings_index, row_no) FILTER (WHERE postings_index IS NOT NULL) AS first_value,
    arg_max(postings_index, row_no) FILTER (WHERE postings_index IS NOT NULL) AS last_value
FROM postings_by_sector
GROUP BY date, market, display_name, variable
HAVING count(*) > 1
