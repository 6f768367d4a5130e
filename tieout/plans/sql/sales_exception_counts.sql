-- uses: sales_match_indicator
SELECT business_id, tax_period,
    count(DISTINCT line_id) FILTER (source = 'local') AS local_rows,
    count(DISTINCT line_id) FILTER (source = 'gov') AS gov_rows,
    count(*) FILTER (source = 'local' AND indicator = 'left_only') AS local_only,
    count(*) FILTER (source = 'gov' AND indicator = 'left_only') AS gov_only
FROM sales_match_indicator GROUP BY ALL
