-- uses: supplier_months, reconcile_purchases
SELECT business_id, tax_period, gstin, local_rows, gov_rows, taxable_gap, tax_gap,
    CASE
        WHEN abs(taxable_gap) <= 10 THEN 'tax_only'
        WHEN local_rows <> gov_rows THEN 'row_count'
        ELSE 'amounts'
    END AS cause
FROM supplier_months ANTI JOIN reconcile_purchases USING (business_id, tax_period, gstin)
WHERE fails
