-- Every purchase row with its number of counterparts and its outcome.
-- uses: purchase_rows, supplier_months
WITH counted AS (
    SELECT own.*, CASE WHEN own.gstin IS NOT NULL THEN (
        SELECT count(*) FROM purchase_rows other
        WHERE other.business_id = own.business_id AND other.tax_period = own.tax_period
            AND other.gstin = own.gstin AND other.bucket IS NOT DISTINCT FROM own.bucket
            AND other.is_local <> own.is_local
    ) END AS counterparts
    FROM purchase_rows own
)
SELECT counted.*, fails,
    CASE
        WHEN gstin IS NULL THEN 'no_gstin'
        WHEN NOT fails THEN 'totals_agree'
        WHEN counterparts > 0 THEN 'matched'
        ELSE 'unmatched'
    END AS outcome
FROM counted LEFT JOIN supplier_months USING (business_id, tax_period, gstin)
