-- uses: picked_rows, sales_sheet_rows
WITH checked AS (
    SELECT file_id, sheet_index, src_row,
        unnest(['taxable_value', 'igst', 'cgst', 'sgst']) AS column_name, sheet_name,
        unnest(CASE
            WHEN kind = 'purchase_local' THEN [cells[6], cells[9], cells[7], cells[8]]
            WHEN sheet_name = 'B2B' THEN cells[10:13]
            ELSE cells[11:14]
        END) AS raw_value
    FROM picked_rows WHERE kind LIKE 'purchase%' AND src_row >= first_data_row
    UNION ALL
    SELECT file_id, sheet_index, src_row,
        unnest(['invoice_date', 'invoice_value', 'tax_rate', 'taxable_value']), sheet_name,
        unnest(six[3:])
    FROM sales_sheet_rows
)
FROM checked
WHERE @filled(raw_value) AND CASE column_name
    WHEN 'invoice_date' THEN @sales_date(raw_value) IS NULL
    WHEN 'tax_rate' THEN @rate(raw_value) IS NULL
    ELSE @money(raw_value) IS NULL
END
