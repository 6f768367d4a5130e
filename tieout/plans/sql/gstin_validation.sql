WITH ids AS (
    SELECT ledger, business_id, gstin, count(*) AS row_count, @fold(gstin) AS folded
    FROM (
        SELECT 'purchase_register' AS ledger, business_id, gstin FROM purchase_register
        UNION ALL SELECT 'sales_register', business_id, gstin FROM sales_register
    )
    WHERE gstin IS NOT NULL GROUP BY ALL
),
weighted AS (
    SELECT *, [
        (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', folded[place]) - 1) * (2 - place % 2)
        FOR place IN range(1, 16)
    ] AS products
    FROM ids
)
SELECT ledger, business_id, gstin, row_count,
    CASE
        WHEN regexp_full_match(folded, '[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][1-9A-Z]Z[0-9A-Z]') IS NOT TRUE
            THEN 'bad_format'
        WHEN list_sum([product // 36 + product % 36 FOR product IN products]) % 36 <> 0
            THEN 'bad_check'
        WHEN folded = gstin THEN 'valid'
        ELSE 'needs_cleaning'
    END AS verdict
FROM weighted
