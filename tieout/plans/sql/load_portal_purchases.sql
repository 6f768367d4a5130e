WITH aligned AS (
    SELECT *, sheet_name = 'B2B-CDNR' AS is_note,
        if(is_note, cells[:4] || cells[6:], cells) AS cell,
        if(is_note AND cells[4] = 'Credit Note', -1, 1) AS sign
    FROM sheet_rows
    WHERE kind = 'purchase_portal' AND sheet_name IN ('B2B', 'B2B-CDNR') AND src_row >= 7
)
SELECT file_id, if(is_note, 'note', 'invoice') AS source, src_row, business_id, tax_period,
    cell[1] AS gstin, cell[2] AS trade_name, cell[3] AS invoice_no, cell[4] AS doc_type,
    @purchase_date(cell[5]) AS invoice_date,
    if(is_note, NULL, @money(cell[6])) AS invoice_value,
    if(is_note, @money(cell[6]), NULL) AS note_value,
    (sign * @money(cell[10]))::DECIMAL(18, 2) AS taxable_value,
    (sign * @money(cell[12]))::DECIMAL(18, 2) AS cgst,
    (sign * @money(cell[13]))::DECIMAL(18, 2) AS sgst,
    (sign * @money(cell[11]))::DECIMAL(18, 2) AS igst
FROM aligned
