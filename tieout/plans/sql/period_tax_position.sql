-- uses: sales_rows, purchase_rows
WITH entries AS (
    SELECT business_id, tax_period, source = 'local' AS is_local,
        exact_taxable::DECIMAL(28, 2) * tax_rate * 0.01 AS due
    FROM sales_rows
    UNION ALL BY NAME
    SELECT business_id, tax_period, is_local, tax FROM purchase_rows
)
SELECT business_id, tax_period,
    round(coalesce(sum(due) FILTER (is_local), 0), 2)::DECIMAL(28, 2) AS output_local,
    round(coalesce(sum(due) FILTER (NOT is_local), 0), 2)::DECIMAL(28, 2) AS output_gov,
    coalesce(sum(tax) FILTER (is_local), 0)::DECIMAL(28, 2) AS input_local,
    coalesce(sum(tax) FILTER (NOT is_local), 0)::DECIMAL(28, 2) AS input_gov,
    (output_local - input_local)::DECIMAL(28, 2) AS net_local,
    (output_gov - input_gov)::DECIMAL(28, 2) AS net_gov,
    (net_local - net_gov)::DECIMAL(28, 2) AS net_gap
FROM entries GROUP BY business_id, tax_period
