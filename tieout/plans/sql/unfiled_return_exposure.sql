WITH RECURSIVE buying AS (
    SELECT DISTINCT buyer.business_id AS buyer_id, seller.business_id AS seller_id
    FROM purchase_register buyer JOIN businesses seller USING (gstin) WHERE @filled(gstin)
),
chains AS (
    SELECT business_id, 0 AS hops, business_id AS origin_id
    FROM sales_register ANTI JOIN portal_sales USING (business_id, tax_period)
    UNION
    SELECT buyer_id, hops + 1, origin_id FROM chains JOIN buying ON seller_id = business_id
    WHERE hops < (SELECT count(DISTINCT buyer_id) FROM buying)
)
FROM chains QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY hops, origin_id) = 1
