-- uses: reconcile_purchases, purchase_rows
WITH aged AS (
    SELECT *, (SELECT last_day(max(tax_period)) FROM purchase_rows) - invoice_date AS age
    FROM reconcile_purchases
)
SELECT business_id, side,
    CASE
        WHEN age IS NULL THEN 'undated'
        WHEN age <= 30 THEN '0-30'
        WHEN age <= 90 THEN '31-90'
        WHEN age <= 180 THEN '91-180'
        ELSE 'over_180'
    END AS age_band,
    count(*) AS exceptions, count(DISTINCT gstin) AS suppliers,
    coalesce(sum(taxable_value), 0)::DECIMAL(28, 2) AS taxable_value,
    coalesce(sum(list_sum([cgst, sgst, igst])), 0)::DECIMAL(28, 2) AS tax
FROM aged GROUP BY ALL
