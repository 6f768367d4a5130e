-- uses: reconcile_supplier_totals
SELECT business_id, tax_period, gstin,
    (cgst_local - cgst_gov)::DECIMAL(28, 2) AS cgst_gap,
    (sgst_local - sgst_gov)::DECIMAL(28, 2) AS sgst_gap,
    (igst_local - igst_gov)::DECIMAL(28, 2) AS igst_gap,
    CASE
        WHEN igst_gap > 10 THEN 'inter_state'
        WHEN igst_gap < -10 THEN 'in_state'
        ELSE 'uneven_split'
    END AS booked_as
FROM reconcile_supplier_totals
WHERE is_same = 'Yes' AND greatest(abs(cgst_gap), abs(sgst_gap), abs(igst_gap)) > 10
