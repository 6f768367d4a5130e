-- uses: sales_sheet_rows
SELECT * EXCLUDE (kind, sheet_index, sheet_name, six)
FROM sales_sheet_rows WHERE kind = 'sales_portal'
