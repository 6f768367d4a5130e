-- The data rows of the sales sheets, as text and as read.
-- uses: picked_rows, sales_headers
SELECT file_id, src_row, business_id, tax_period, six[1] AS gstin, six[2] AS invoice_no,
    @sales_date(six[3]) AS invoice_date, @money(six[4]) AS invoice_value, @rate(six[5]) AS tax_rate,
    trunc(@money(six[6]))::BIGINT AS taxable_value, kind, sheet_index, sheet_name, six
FROM (
    SELECT *, [cells[place] FOR place IN places] AS six
    FROM picked_rows JOIN sales_headers USING (file_id) WHERE src_row >= first_data_row
)
