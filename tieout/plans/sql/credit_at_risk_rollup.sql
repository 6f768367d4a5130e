-- uses: supplier_months
SELECT ['scope', 'business', 'period', 'all'][grouping(business_id, tax_period) + 1] AS level,
    business_id, tax_period, count(*) AS supplier_months, count(*) FILTER (fails) AS failed,
    coalesce(sum(tax_gap) FILTER (fails AND tax_gap > 0), 0)::DECIMAL(28, 2) AS at_risk,
    coalesce(sum(-tax_gap) FILTER (fails AND tax_gap < 0), 0)::DECIMAL(28, 2) AS unclaimed
FROM supplier_months GROUP BY CUBE (business_id, tax_period)
