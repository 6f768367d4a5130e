-- uses: sales_rows
SELECT * FROM (
    SELECT line_id, business_id, tax_period, invoice_no, loaded_at + INTERVAL 720 HOUR AS due_at,
        (
            SELECT min(loaded_at) FROM sales_rows gov
            WHERE gov.source = 'gov' AND gov.identity = book.identity
        ) AS filed_at
    FROM sales_rows book WHERE source = 'local'
)
WHERE due_at < (SELECT max(loaded_at) FROM portal_sales) AND (filed_at IS NULL OR filed_at > due_at)
