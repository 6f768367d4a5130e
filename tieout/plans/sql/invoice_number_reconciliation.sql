-- uses: purchase_rows
SELECT business_id, gstin, doc_no,
    min(tax_period) FILTER (is_local) AS local_period,
    min(tax_period) FILTER (NOT is_local) AS gov_period,
    coalesce(sum(if(is_local, taxable_value, -taxable_value)), 0)::DECIMAL(28, 2) AS taxable_gap,
    sum(if(is_local, tax, -tax))::DECIMAL(28, 2) AS tax_gap,
    CASE
        WHEN gov_period IS NULL THEN 'local_only'
        WHEN local_period IS NULL THEN 'gov_only'
        WHEN abs(taxable_gap) > 10 OR abs(tax_gap) > 10 THEN 'amount_differs'
        WHEN local_period <> gov_period THEN 'period_differs'
        ELSE 'matched'
    END AS status
FROM (SELECT *, @fold(supplier_no) AS doc_no FROM purchase_rows)
WHERE gstin IS NOT NULL AND doc_no IS NOT NULL
GROUP BY business_id, gstin, doc_no
