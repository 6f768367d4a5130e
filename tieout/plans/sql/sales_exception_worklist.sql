-- uses: reconcile_sales
SELECT
    row_number() OVER (ORDER BY side = 'gov_only', invoice_date, invoice_no, line_id) AS position,
    *
FROM reconcile_sales
