-- uses: purchase_rows
WITH numbered AS (
    SELECT *, @fold(supplier_no) AS doc_no, coalesce(itc_availability = 'No', false) AS refused
    FROM purchase_rows
)
SELECT business_id, gstin, doc_no,
    min(tax_period) FILTER (is_local) AS booked_period,
    (sum(tax) FILTER (is_local))::DECIMAL(28, 2) AS tax_booked,
    least(
        tax_booked - coalesce(sum(tax) FILTER (NOT is_local AND NOT refused), 0),
        sum(tax) FILTER (refused)
    )::DECIMAL(28, 2) AS tax_to_reverse,
    min(reason) FILTER (refused) AS reason
FROM numbered WHERE gstin IS NOT NULL AND doc_no IS NOT NULL
GROUP BY business_id, gstin, doc_no
HAVING bool_or(is_local) AND bool_or(refused) AND tax_to_reverse > 0
