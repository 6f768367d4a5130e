-- uses: purchase_rows
WITH known AS (
    SELECT DISTINCT business_id, gstin, @fold(trade_name) AS name
    FROM purchase_rows WHERE NOT is_local AND @filled(gstin)
)
SELECT line_id, book.business_id, tax_period, taxable_value,
    coalesce(list_sum([cgst, sgst, igst]), 0)::DECIMAL(28, 2) AS tax,
    count(known.gstin) AS candidates,
    if(count(known.gstin) = 1, min(known.gstin), NULL) AS suggested_gstin
FROM purchase_register book
LEFT JOIN known ON known.business_id = book.business_id AND known.name = @fold(particulars)
WHERE NOT @filled(book.gstin)
GROUP BY ALL
