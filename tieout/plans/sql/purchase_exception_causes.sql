-- uses: judged_purchases, supplier_months
WITH numbered AS (SELECT *, @fold(supplier_no) AS doc_no FROM judged_purchases),
sought AS (
    SELECT own.source, own.line_id, own.business_id, own.tax_period, own.gstin, own.doc_no,
        own.taxable_value,
        bool_or(other.tax_period = own.tax_period) AS in_same_month,
        min(other.tax_period) AS first_period
    FROM numbered own LEFT JOIN numbered other
        ON other.business_id = own.business_id AND other.gstin = own.gstin
        AND other.doc_no = own.doc_no AND other.is_local <> own.is_local
    WHERE own.outcome = 'unmatched'
    GROUP BY ALL
)
SELECT sought.* EXCLUDE (in_same_month, first_period),
    CASE
        WHEN in_same_month THEN 'amount_differs'
        WHEN NOT in_same_month THEN 'other_month'
        WHEN local_rows = 0 OR gov_rows = 0 THEN 'supplier_absent'
        WHEN doc_no IS NULL THEN 'no_number'
        ELSE 'document_absent'
    END AS cause,
    if(NOT in_same_month, first_period, NULL) AS other_period
FROM sought JOIN supplier_months USING (business_id, tax_period, gstin)
