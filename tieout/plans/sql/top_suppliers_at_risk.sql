-- uses: reconcile_purchases
WITH suppliers AS (
    SELECT business_id, gstin, count(*) AS exceptions,
        sum(list_sum([cgst, sgst, igst]))::DECIMAL(28, 2) AS tax_at_risk
    FROM reconcile_purchases WHERE side = 'local_only'
    GROUP BY ALL HAVING tax_at_risk > 0
)
SELECT business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY tax_at_risk DESC, gstin))::INTEGER
        AS position,
    gstin, exceptions, tax_at_risk,
    tax_at_risk::DOUBLE / (sum(tax_at_risk) OVER (PARTITION BY business_id))::DOUBLE AS share
FROM suppliers QUALIFY position <= 10
