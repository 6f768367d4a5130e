SELECT file_id, sheet_index, kind, sheet_name, count(*) FILTER (src_row >= 1) AS row_count,
    CASE kind
        WHEN 'purchase_portal' THEN sheet_name IN ('B2B', 'B2B-CDNR')
        WHEN 'purchase_local' THEN sheet_index = 0
        WHEN 'sales_local' THEN sheet_name = 'b2b'
        ELSE sheet_index IS NOT DISTINCT FROM
            max(if(contains(sheet_name, 'b2b'), sheet_index, NULL)) OVER (PARTITION BY file_id)
    END AS picked
FROM sheet_rows GROUP BY file_id, sheet_index, kind, sheet_name
