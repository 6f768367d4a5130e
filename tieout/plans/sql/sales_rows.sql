-- Every sales row of both sides, with its date and numbers read.
WITH as_written AS (
    SELECT 'local' AS source, * FROM sales_register
    UNION ALL BY NAME
    SELECT 'gov' AS source,
        * REPLACE (invoice_value::TEXT AS invoice_value, tax_rate::TEXT AS tax_rate)
    FROM portal_sales
),
parsed AS (
    SELECT *, @sales_date(invoice_date) AS dated, @money(invoice_value) AS worth,
        @rate(tax_rate) AS rate
    FROM as_written
)
SELECT source, line_id, business_id, tax_period, gstin, invoice_no,
    dated AS invoice_date, worth AS invoice_value, rate AS tax_rate,
    trunc(taxable_value)::BIGINT AS taxable_value,
    (@filled(invoice_date) AND dated IS NULL) OR (@filled(invoice_value) AND worth IS NULL)
        OR (@filled(tax_rate) AND rate IS NULL) AS unreadable,
    taxable_value AS exact_taxable,
    loaded_at,
    dense_rank() OVER (
        ORDER BY business_id, tax_period, gstin, invoice_no, dated, worth, rate,
            trunc(taxable_value)
    ) AS identity
FROM parsed
