-- uses: reconcile_sales
WITH exceptions AS (SELECT *, @fold(invoice_no) AS doc_no FROM reconcile_sales),
compared AS (
    SELECT book.line_id AS local_line_id, book.business_id, book.tax_period, book.invoice_no,
        gov.line_id AS gov_line_id,
        [
            field FOR field IN [
                if(book.gstin IS DISTINCT FROM gov.gstin, 'gstin', NULL),
                if(book.invoice_no IS DISTINCT FROM gov.invoice_no, 'invoice_no', NULL),
                if(book.invoice_date IS DISTINCT FROM gov.invoice_date, 'invoice_date', NULL),
                if(book.invoice_value IS DISTINCT FROM gov.invoice_value, 'invoice_value', NULL),
                if(book.tax_rate IS DISTINCT FROM gov.tax_rate, 'tax_rate', NULL),
                if(book.taxable_value IS DISTINCT FROM gov.taxable_value, 'taxable_value', NULL)
            ] IF field IS NOT NULL
        ] AS differing
    FROM exceptions book LEFT JOIN exceptions gov
        ON gov.side = 'gov_only' AND gov.business_id = book.business_id
        AND gov.tax_period = book.tax_period AND gov.doc_no = book.doc_no
    WHERE book.side = 'local_only'
)
SELECT * EXCLUDE (differing),
    if(gov_line_id IS NULL, 'not_found', array_to_string(differing, ',')) AS reason
FROM compared
QUALIFY row_number() OVER (PARTITION BY local_line_id ORDER BY len(differing), gov_line_id) = 1
