-- uses: purchase_rows
SELECT source, line_id, business_id, tax_period, gstin, invoice_no, invoice_date,
    coalesce(strftime(invoice_date, '%d/%m/%Y'), '') AS date_text,
    taxable_value, cgst, sgst, igst, bucket
FROM purchase_rows
