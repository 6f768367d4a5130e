-- uses: sales_rows
SELECT own.source, own.line_id, other.line_id AS other_line_id, own.business_id, own.tax_period,
    if(other.line_id IS NULL, 'left_only', 'both') AS indicator
FROM sales_rows own
LEFT JOIN sales_rows other ON other.identity = own.identity AND other.source <> own.source
