WITH owners AS (
    SELECT gstin, min(business_id) AS owner_id FROM businesses WHERE @filled(gstin) GROUP BY gstin
),
trades AS (
    SELECT business_id AS seller_id, owner_id AS buyer_id, tax_period, taxable_value AS sale
    FROM sales_register JOIN owners USING (gstin)
    UNION ALL BY NAME
    SELECT owner_id AS seller_id, business_id AS buyer_id, tax_period, taxable_value AS purchase
    FROM purchase_register JOIN owners USING (gstin) WHERE v_code = 'PV'
)
SELECT seller_id, buyer_id, tax_period,
    coalesce(sum(sale), 0)::DECIMAL(28, 2) AS sold,
    coalesce(sum(purchase), 0)::DECIMAL(28, 2) AS booked,
    if(abs(sold - booked) <= 10, 'Yes', 'No') AS is_same
FROM trades WHERE seller_id <> buyer_id
GROUP BY seller_id, buyer_id, tax_period
