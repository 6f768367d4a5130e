-- The rows of the sheets that the checks read.
-- uses: sheet_inventory
SELECT *,
    CASE kind
        WHEN 'purchase_portal' THEN 7 WHEN 'purchase_local' THEN 1 WHEN 'sales_portal' THEN 5 ELSE 2
    END AS first_data_row
FROM sheet_rows SEMI JOIN (FROM sheet_inventory WHERE picked) USING (file_id, sheet_index)
