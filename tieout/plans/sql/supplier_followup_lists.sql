-- uses: reconcile_purchases
SELECT gstin,
    row_number() OVER (
        PARTITION BY gstin
        ORDER BY side = 'gov_only', taxable_value, tax_period, business_id, invoice_no,
            invoice_date, cgst, sgst, igst
    ) AS position,
    side, business_id, tax_period, invoice_no, invoice_date, taxable_value, cgst, sgst, igst
FROM reconcile_purchases
