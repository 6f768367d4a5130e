SELECT edit_id, line_id, (row_number() OVER in_time)::INTEGER AS version, edited_at AS valid_from,
    lead(edited_at) OVER in_time AS valid_to, deleted, business_id, tax_period, gstin, taxable_value
FROM (SELECT DISTINCT * FROM register_edits)
WINDOW in_time AS (PARTITION BY line_id ORDER BY edited_at, edit_id)
