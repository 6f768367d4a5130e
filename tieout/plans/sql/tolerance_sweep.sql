-- uses: purchase_rows, supplier_months
WITH settings AS (
    SELECT * FROM (SELECT DISTINCT tax_period FROM purchase_rows),
        unnest([0, 1, 10, 100]) tolerances(tolerance_rupees),
        unnest([1, 10, 100]) steps(rounding_step)
),
failing AS (
    SELECT * FROM settings JOIN supplier_months USING (tax_period)
    WHERE abs(taxable_gap) > tolerance_rupees OR abs(tax_gap) > tolerance_rupees
),
rounded AS (
    SELECT *, abs(taxable_value::DECIMAL(28, 2) * 100)::HUGEINT AS paise,
        sign(taxable_value) * (
            (paise + 50 * rounding_step) // (100 * rounding_step)
            - if(paise % (200 * rounding_step) = 50 * rounding_step, 1, 0)
        ) AS multiple
    FROM failing JOIN purchase_rows USING (business_id, tax_period, gstin)
),
listed AS (
    SELECT DISTINCT tolerance_rupees, rounding_step, business_id, tax_period, is_local, gstin,
        invoice_no, invoice_date, taxable_value, cgst, sgst, igst
    FROM rounded
    QUALIFY count(DISTINCT is_local) OVER (
        PARTITION BY tolerance_rupees, rounding_step, business_id, tax_period, gstin, multiple
    ) = 1
),
counted AS (
    FROM settings
    UNION ALL BY NAME
    SELECT tax_period, tolerance_rupees, rounding_step, true AS failed FROM failing
    UNION ALL BY NAME
    SELECT tax_period, tolerance_rupees, rounding_step, is_local FROM listed
)
SELECT tax_period, tolerance_rupees, rounding_step, count(failed) AS failed_suppliers,
    count(*) FILTER (is_local) AS local_only, count(*) FILTER (NOT is_local) AS gov_only
FROM counted GROUP BY ALL
