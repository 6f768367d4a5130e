-- uses: purchase_rows
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY business_id, tax_period, gstin, bucket, is_local
        ORDER BY taxable_value, source = 'note', line_id
    ) AS turn
    FROM purchase_rows WHERE gstin IS NOT NULL
)
SELECT own.source, own.line_id, own.business_id, own.tax_period, own.gstin, own.bucket,
    other.source AS partner_source, other.line_id AS partner_line_id
FROM ranked own LEFT JOIN ranked other
    ON own.business_id = other.business_id AND own.tax_period = other.tax_period
    AND own.gstin = other.gstin AND own.bucket IS NOT DISTINCT FROM other.bucket
    AND own.turn = other.turn AND own.is_local <> other.is_local
