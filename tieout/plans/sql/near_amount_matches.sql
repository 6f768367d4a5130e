-- uses: unmatched_purchases
SELECT book.line_id AS local_line_id, business_id, tax_period, gstin,
    gov.source AS gov_source, gov.line_id AS gov_line_id,
    (book.taxable_value - gov.taxable_value)::DECIMAL(18, 2) AS difference,
    count(*) OVER (PARTITION BY book.line_id) AS candidates
FROM unmatched_purchases book JOIN unmatched_purchases gov USING (business_id, tax_period, gstin)
WHERE book.is_local AND NOT gov.is_local
    AND abs(book.taxable_value::DECIMAL(28, 2) - gov.taxable_value) <= 10
QUALIFY row_number() OVER (
    PARTITION BY book.line_id ORDER BY abs(difference), gov.source = 'note', gov.line_id
) = 1
