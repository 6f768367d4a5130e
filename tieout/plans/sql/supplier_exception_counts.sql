-- uses: reconcile_purchases, supplier_months
SELECT business_id, tax_period, gstin, name,
    count(*) FILTER (side = 'local_only') AS local_only,
    count(*) FILTER (side = 'gov_only') AS gov_only,
    coalesce(sum(taxable_value) FILTER (side = 'local_only'), 0)::DECIMAL(28, 2)
        AS local_only_value,
    coalesce(sum(taxable_value) FILTER (side = 'gov_only'), 0)::DECIMAL(28, 2) AS gov_only_value
FROM reconcile_purchases JOIN supplier_months USING (business_id, tax_period, gstin)
GROUP BY ALL
