-- uses: sales_rows
SELECT source || '_only' AS side, line_id, business_id, tax_period,
    gstin, invoice_no, invoice_date, invoice_value, tax_rate, taxable_value
FROM sales_rows own
ANTI JOIN sales_rows other ON other.identity = own.identity AND other.source <> own.source
