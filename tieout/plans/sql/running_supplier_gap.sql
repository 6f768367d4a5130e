-- uses: supplier_months
WITH runs AS (
    SELECT *, year(tax_period) * 12 + month(tax_period)
        - row_number() OVER (PARTITION BY business_id, gstin, fails ORDER BY tax_period) AS run
    FROM supplier_months
)
SELECT business_id, tax_period, gstin, taxable_gap, tax_gap,
    (sum(taxable_gap) OVER so_far)::DECIMAL(28, 2) AS running_taxable_gap,
    (sum(tax_gap) OVER so_far)::DECIMAL(28, 2) AS running_tax_gap,
    if(fails, count(*) OVER (PARTITION BY business_id, gstin, fails, run ORDER BY tax_period), 0)
        AS failing_streak
FROM runs
WINDOW so_far AS (PARTITION BY business_id, gstin ORDER BY tax_period)
