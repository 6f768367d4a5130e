-- uses: sales_rows
SELECT business_id, tax_period, tax_rate,
    count(*) FILTER (source = 'local') AS local_rows,
    count(*) FILTER (source = 'gov') AS gov_rows,
    coalesce(sum(exact_taxable) FILTER (source = 'local'), 0)::DECIMAL(28, 2) AS taxable_local,
    coalesce(sum(exact_taxable) FILTER (source = 'gov'), 0)::DECIMAL(28, 2) AS taxable_gov,
    (taxable_local - taxable_gov)::DECIMAL(28, 2) AS gap,
    if(abs(gap) <= 10, 'Yes', 'No') AS is_same
FROM sales_rows GROUP BY business_id, tax_period, tax_rate
