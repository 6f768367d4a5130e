-- uses: purchase_rows
SELECT gstin, coalesce(last(trade_name ORDER BY tax_period, source = 'note', line_id), '') AS name,
    max(tax_period) AS last_period, count(DISTINCT trade_name) AS spellings, count(*) AS portal_rows
FROM purchase_rows WHERE NOT is_local AND gstin IS NOT NULL
GROUP BY gstin
