-- uses: picked_rows, sales_headers, quarantine_bad_cells
WITH contents AS (
    SELECT file_id, count(DISTINCT sheet_index) AS sheets,
        count(*) FILTER (src_row >= first_data_row) AS found_rows
    FROM picked_rows GROUP BY file_id
)
SELECT file_id, business_id, tax_period, kind,
    CASE
        WHEN coalesce(sheets, 0) < if(kind = 'purchase_portal', 2, 1) THEN 'missing_sheet'
        WHEN kind LIKE 'sales%' AND places IS NULL THEN 'missing_column'
        WHEN found_bad > 0 THEN 'bad_cell'
        ELSE 'ok'
    END AS status,
    if(status LIKE 'missing%', NULL, found_rows) AS data_rows,
    if(status LIKE 'missing%', NULL, coalesce(found_bad, 0)) AS bad_cells
FROM (SELECT DISTINCT file_id, business_id, tax_period, kind FROM sheet_rows)
LEFT JOIN contents USING (file_id)
LEFT JOIN sales_headers USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS found_bad FROM quarantine_bad_cells GROUP BY ALL
) USING (file_id)
