SELECT file_id, src_row, business_id, tax_period, cells[5] AS gstin, cells[4] AS particulars,
    concat(cells[2], '/', cells[3]) AS invoice_no, @purchase_date(cells[1]) AS invoice_date,
    @money(cells[6]) AS taxable_value, @money(cells[7]) AS cgst, @money(cells[8]) AS sgst,
    @money(cells[9]) AS igst, @money(cells[10]) AS total_gst, @money(cells[11]) AS cess,
    cells[12] AS ref_no, @rate(cells[13]) AS tax_rate
FROM sheet_rows WHERE kind = 'purchase_local' AND sheet_index = 0 AND src_row >= 1
