-- uses: sales_rows
WITH ambiguous AS (
    SELECT sales_rows.*,
        try_strptime(trim(written.invoice_date), '%m/%d/%Y') AS month_first,
        try_strptime(trim(written.invoice_date), '%d/%m/%Y') AS day_first
    FROM sales_rows JOIN sales_register written USING (line_id)
    WHERE source = 'local' AND regexp_full_match(written.invoice_date, ' *\d\d?/\d\d?/\d{4} *')
        AND month_first <> day_first
),
tried AS (
    SELECT book.business_id, book.line_id,
        bool_or(gov.invoice_date = month_first) AS as_month_first,
        bool_or(gov.invoice_date = day_first) AS as_day_first
    FROM ambiguous book LEFT JOIN sales_rows gov
        ON gov.source = 'gov' AND gov.business_id = book.business_id
        AND gov.tax_period = book.tax_period
        AND gov.gstin IS NOT DISTINCT FROM book.gstin
        AND gov.invoice_no IS NOT DISTINCT FROM book.invoice_no
        AND gov.invoice_value IS NOT DISTINCT FROM book.invoice_value
        AND gov.tax_rate IS NOT DISTINCT FROM book.tax_rate
        AND gov.taxable_value IS NOT DISTINCT FROM book.taxable_value
    GROUP BY ALL
)
SELECT business_id, count(*) AS ambiguous_rows,
    count(*) FILTER (as_month_first) AS month_first_matches,
    count(*) FILTER (as_day_first) AS day_first_matches,
    CASE sign(day_first_matches - month_first_matches)
        WHEN 1 THEN 'day_first' WHEN -1 THEN 'month_first' ELSE 'unclear'
    END AS date_order
FROM tried GROUP BY business_id
