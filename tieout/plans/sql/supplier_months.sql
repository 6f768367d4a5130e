-- Each supplier-month's row counts, gaps, name and verdict.
-- uses: purchase_rows
SELECT business_id, tax_period, gstin,
    count(*) FILTER (is_local) AS local_rows,
    count(*) FILTER (NOT is_local) AS gov_rows,
    coalesce(sum(if(is_local, taxable_value, -taxable_value)), 0)::DECIMAL(28, 2) AS taxable_gap,
    sum(if(is_local, tax, -tax))::DECIMAL(28, 2) AS tax_gap,
    coalesce(last(trade_name ORDER BY source = 'note', line_id) FILTER (NOT is_local), '') AS name,
    abs(taxable_gap) > 10 OR abs(tax_gap) > 10 AS fails
FROM purchase_rows
WHERE gstin IS NOT NULL
GROUP BY business_id, tax_period, gstin
