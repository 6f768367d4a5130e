-- uses: supplier_months
WITH ids AS (SELECT *, @fold(gstin) AS folded FROM supplier_months),
pairs AS (
    SELECT business_id, tax_period, book.gstin AS local_gstin, gov.gstin AS gov_gstin,
        (book.taxable_gap + gov.taxable_gap)::DECIMAL(28, 2) AS taxable_gap,
        regexp_extract_all(book.folded, '.') AS typed, regexp_extract_all(gov.folded, '.') AS filed
    FROM ids book JOIN ids gov USING (business_id, tax_period)
    WHERE book.gov_rows = 0 AND gov.local_rows = 0
)
-- levenshtein() counts bytes, so each character is first respelled as one byte.
SELECT business_id, tax_period, local_gstin, gov_gstin,
    levenshtein(
        array_to_string([chr(list_position(typed || filed, c)) FOR c IN typed], ''),
        array_to_string([chr(list_position(typed || filed, c)) FOR c IN filed], '')
    )::INTEGER AS distance,
    taxable_gap
FROM pairs WHERE distance <= 2
