-- uses: reconcile_purchases, supplier_months
WITH printed AS (
    SELECT *,
        array_to_string(
            [
                concat(field, repeat(' ', 10 - coalesce(length(field), 0)))
                FOR field IN [strftime(invoice_date, '%d/%m/%Y'), invoice_no]
            ] || [
                concat(repeat(' ', 10 - coalesce(length(field), 0)), field)
                FOR field IN [taxable_value, cgst, sgst, igst]::VARCHAR[]
            ],
            ' | '
        ) AS line,
        row_number() OVER (ORDER BY taxable_value, invoice_no, invoice_date, cgst, sgst, igst)
            AS place
    FROM reconcile_purchases
),
blocks AS (
    SELECT business_id, tax_period, gstin, list_concat(
        [repeat('-', 50), gstin || ' - ' || name, repeat('-', 50)],
        ['Local but not Gov -  ' || count(*) FILTER (side = 'local_only')],
        list(line ORDER BY place) FILTER (side = 'local_only'),
        ['', '', 'Gov but not Local -  ' || count(*) FILTER (side = 'gov_only')],
        list(line ORDER BY place) FILTER (side = 'gov_only'),
        ['', '', '']
    ) AS lines
    FROM printed JOIN supplier_months USING (business_id, tax_period, gstin)
    GROUP BY business_id, tax_period, gstin, name
),
reports AS (
    SELECT business_id, tax_period, flatten(list(lines ORDER BY gstin)) AS lines
    FROM blocks GROUP BY ALL
)
SELECT business_id, tax_period, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM reports
