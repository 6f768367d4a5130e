-- uses: judged_purchases
SELECT source, line_id, business_id, tax_period, gstin, taxable_value, bucket
FROM judged_purchases
WHERE outcome = 'totals_agree' AND counterparts = 0
