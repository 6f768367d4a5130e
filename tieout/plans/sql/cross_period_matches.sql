-- uses: unmatched_purchases
SELECT book.line_id AS local_line_id, book.business_id, book.tax_period, book.gstin,
    gov.source AS gov_source, gov.line_id AS gov_line_id, gov.tax_period AS gov_period,
    date_diff('month', book.tax_period, gov.tax_period)::INTEGER AS months_later
FROM unmatched_purchases book LEFT JOIN unmatched_purchases gov
    ON NOT gov.is_local AND gov.business_id = book.business_id AND gov.gstin = book.gstin
    AND gov.bucket = book.bucket
    AND abs(date_diff('month', book.tax_period, gov.tax_period)) BETWEEN 1 AND 3
WHERE book.is_local
QUALIFY row_number() OVER (
    PARTITION BY book.line_id
    ORDER BY abs(months_later), gov.tax_period DESC, gov.source = 'note', gov.line_id
) = 1
