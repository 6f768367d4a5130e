-- Every purchase row of both sides, signed and with its bucket.
WITH as_written AS (
    SELECT 'register' AS source, 1 AS sign, line_id, business_id, tax_period, loaded_at, gstin,
        NULL AS trade_name, concat(v_code, '/', bill_no) AS invoice_no, ref_no AS supplier_no,
        invoice_date, taxable_value, cgst, sgst, igst, NULL AS itc_availability, NULL AS reason
    FROM purchase_register
    UNION ALL
    SELECT 'invoice', 1, line_id, business_id, tax_period, loaded_at, gstin,
        trade_name, invoice_no, invoice_no, invoice_date, taxable_value, cgst, sgst, igst,
        itc_availability, reason
    FROM portal_invoices
    UNION ALL
    SELECT 'note', if(doc_type = 'Credit Note', -1, 1), line_id, business_id, tax_period, loaded_at,
        gstin, trade_name, invoice_no, invoice_no, invoice_date, taxable_value, cgst, sgst, igst,
        itc_availability, reason
    FROM portal_notes
),
signed AS (
    SELECT * REPLACE (
        @purchase_date(invoice_date) AS invoice_date,
        if(sign < 0, -taxable_value, taxable_value) AS taxable_value,
        if(sign < 0, -cgst, cgst) AS cgst,
        if(sign < 0, -sgst, sgst) AS sgst,
        if(sign < 0, -igst, igst) AS igst
    )
    FROM as_written
)
SELECT *,
    source = 'register' AS is_local,
    coalesce(cgst, 0)::DECIMAL(28, 2) + coalesce(sgst, 0) + coalesce(igst, 0) AS tax,
    (round(taxable_value::DECIMAL(28, 2), -1)
        - if(abs(taxable_value) % 20 = 5, 10 * sign(taxable_value), 0))::BIGINT AS bucket
FROM signed
