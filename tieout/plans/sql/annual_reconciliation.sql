-- uses: supplier_months
SELECT business_id, (year(tax_period) - if(month(tax_period) < 4, 1, 0))::INTEGER AS financial_year,
    gstin, count(*) AS months, count(*) FILTER (fails) AS failed_months,
    sum(taxable_gap)::DECIMAL(28, 2) AS taxable_gap, sum(tax_gap)::DECIMAL(28, 2) AS tax_gap,
    if(abs(sum(taxable_gap)) <= 10 AND abs(sum(tax_gap)) <= 10, 'Yes', 'No') AS is_same
FROM supplier_months GROUP BY ALL
