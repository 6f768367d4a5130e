-- uses: unmatched_purchases
SELECT DISTINCT business_id, tax_period, if(is_local, 'local_only', 'gov_only') AS side,
    gstin, invoice_no, invoice_date, taxable_value, cgst, sgst, igst
FROM unmatched_purchases
