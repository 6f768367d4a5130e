-- uses: purchase_rows, supplier_months
SELECT business_id, tax_period, gstin,
    coalesce(sum(taxable_value) FILTER (is_local), 0)::DECIMAL(28, 2) AS taxable_local,
    coalesce(sum(cgst) FILTER (is_local), 0)::DECIMAL(28, 2) AS cgst_local,
    coalesce(sum(sgst) FILTER (is_local), 0)::DECIMAL(28, 2) AS sgst_local,
    coalesce(sum(igst) FILTER (is_local), 0)::DECIMAL(28, 2) AS igst_local,
    coalesce(sum(taxable_value) FILTER (NOT is_local), 0)::DECIMAL(28, 2) AS taxable_gov,
    coalesce(sum(cgst) FILTER (NOT is_local), 0)::DECIMAL(28, 2) AS cgst_gov,
    coalesce(sum(sgst) FILTER (NOT is_local), 0)::DECIMAL(28, 2) AS sgst_gov,
    coalesce(sum(igst) FILTER (NOT is_local), 0)::DECIMAL(28, 2) AS igst_gov,
    if(fails, 'No', 'Yes') AS is_same,
    name
FROM purchase_rows JOIN supplier_months USING (business_id, tax_period, gstin)
GROUP BY ALL
