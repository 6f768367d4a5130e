-- Where the six labels stand, in each sales file that has them all.
-- uses: picked_rows
SELECT file_id, [
    list_position([lower(cell) FOR cell IN cells], label)
    FOR label IN [
        'gstin/uin of recipient', 'invoice number', 'invoice date', 'invoice value', 'rate',
        'taxable value'
    ]
] AS places
FROM picked_rows
WHERE kind LIKE 'sales%' AND src_row = first_data_row - 1 AND list_count(places) = 6
