-- uses: sales_rows
SELECT *, (local_copies - gov_copies) * taxable_value AS surplus_taxable
FROM (
    SELECT business_id, tax_period, gstin, invoice_no, invoice_date, invoice_value, tax_rate,
        taxable_value,
        count(*) FILTER (source = 'local') AS local_copies,
        count(*) FILTER (source = 'gov') AS gov_copies
    FROM sales_rows GROUP BY ALL
)
WHERE local_copies > 0 AND gov_copies > 0 AND local_copies <> gov_copies
