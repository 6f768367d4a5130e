WITH bookings AS (
    SELECT *, @fold(gstin) AS supplier, @fold(ref_no) AS document FROM purchase_register
)
SELECT line_id, business_id, tax_period,
    first_value(line_id) OVER copies AS first_line_id,
    first_value(tax_period) OVER copies AS first_period,
    v_code IS NOT DISTINCT FROM first_value(v_code) OVER copies
        AND bill_no IS NOT DISTINCT FROM first_value(bill_no) OVER copies AS same_voucher,
    coalesce(list_sum([cgst, sgst, igst]), 0)::DECIMAL(28, 2) AS tax_claimed_again
FROM bookings
WHERE supplier IS NOT NULL AND document IS NOT NULL AND taxable_value IS NOT NULL
WINDOW copies AS (
    PARTITION BY business_id, supplier, document, taxable_value ORDER BY tax_period, line_id
)
QUALIFY row_number() OVER copies > 1
