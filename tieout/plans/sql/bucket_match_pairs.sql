-- uses: judged_purchases
SELECT book.line_id AS local_line_id, gov.source AS gov_source, gov.line_id AS gov_line_id,
    business_id, tax_period, gstin, book.bucket,
    (book.taxable_value - gov.taxable_value)::DECIMAL(18, 2) AS difference
FROM judged_purchases book JOIN judged_purchases gov USING (business_id, tax_period, gstin)
WHERE book.fails AND book.is_local AND NOT gov.is_local
    AND book.bucket IS NOT DISTINCT FROM gov.bucket
