-- uses: sales_rows, reconcile_sales
WITH entries AS (
    SELECT business_id, tax_period, side,
        row_number() OVER (
            ORDER BY invoice_date, invoice_no, gstin, invoice_value, tax_rate, taxable_value
        ) AS place,
        [
            gstin, invoice_no,
            if(invoice_date = invoice_date::DATE, invoice_date::DATE::TEXT, invoice_date::TEXT),
            invoice_value::TEXT, tax_rate::TEXT, taxable_value::TEXT
        ] AS cells
    FROM reconcile_sales
    UNION ALL
    SELECT DISTINCT business_id, tax_period, unnest(['local_only', 'gov_only']), 0,
        ['GSTIN', 'I-Number', 'I-Date', 'I-Value', 'Tax-Rate', 'Taxable-Value']
    FROM sales_rows
),
aligned AS (
    SELECT *, lpad(
        coalesce(cells[field], ''),
        (max(length(cells[field])) OVER (PARTITION BY business_id, tax_period, side, field))::INT,
        ' '
    ) AS cell
    FROM entries, range(1, 7) fields(field)
),
printed AS (
    SELECT business_id, tax_period, side, place, string_agg(cell, ' ' ORDER BY field) AS line
    FROM aligned GROUP BY ALL
),
sections AS (
    SELECT business_id, tax_period, side, list_concat(
        if(side = 'local_only', ['', ''], ['']),
        [
            repeat('-', 22) || if(side = 'local_only', 'Local but not gov', 'Gov but not local')
            || ' - ' || (count(*) - 1) || repeat('-', 37)
        ],
        list(line ORDER BY place),
        [repeat('-', 76)]
    ) AS lines
    FROM printed GROUP BY business_id, tax_period, side
),
reports AS (
    SELECT business_id, tax_period, flatten(list(lines ORDER BY side = 'gov_only')) AS lines
    FROM sections GROUP BY ALL
)
SELECT business_id, tax_period, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM reports
