-- uses: purchase_rows, supplier_months
SELECT business_id, tax_period, gstin,
    coalesce(sum(taxable_value) FILTER (is_local), 0)::DECIMAL(28, 2) AS taxable_local,
    coalesce(sum(taxable_value) FILTER (NOT is_local), 0)::DECIMAL(28, 2) AS taxable_gov,
    coalesce(sum(tax) FILTER (is_local), 0)::DECIMAL(28, 2) AS tax_local,
    coalesce(sum(tax) FILTER (NOT is_local), 0)::DECIMAL(28, 2) AS tax_gov,
    if(fails, 'No', 'Yes') AS is_same,
    max(loaded_at) AS last_loaded_at
FROM purchase_rows JOIN supplier_months USING (business_id, tax_period, gstin)
GROUP BY ALL
