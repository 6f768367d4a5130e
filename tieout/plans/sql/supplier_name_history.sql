-- uses: purchase_rows
WITH monthly AS (
    SELECT gstin, tax_period, last(trade_name ORDER BY source = 'note', line_id) AS name
    FROM purchase_rows WHERE NOT is_local AND gstin IS NOT NULL AND @filled(trade_name)
    GROUP BY ALL
),
changes AS (
    FROM monthly
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY gstin ORDER BY tax_period)
)
SELECT gstin, (row_number() OVER in_time)::INTEGER AS version, name, tax_period AS valid_from,
    lead(tax_period) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY gstin ORDER BY tax_period)
