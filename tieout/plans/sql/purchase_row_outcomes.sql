-- uses: judged_purchases
SELECT source, line_id, business_id, tax_period, gstin, bucket, counterparts, outcome
FROM judged_purchases
