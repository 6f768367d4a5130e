WITH bookings AS (
    SELECT *, coalesce(list_sum([cgst, sgst, igst]), 0)::DECIMAL(28, 2) AS booked_tax,
        round(taxable_value::DECIMAL(28, 2) * tax_rate * 0.01, 2)::DECIMAL(28, 2) AS expected_tax
    FROM purchase_register
)
SELECT line_id, rule, business_id, tax_period, booked_tax, expected_tax
FROM bookings, LATERAL (VALUES
    ('rate', abs(expected_tax - booked_tax) > 10),
    ('total', abs(total_gst - booked_tax) > 10),
    ('split', abs(coalesce(cgst, 0)::DECIMAL(28, 2) - coalesce(sgst, 0)) > 10),
    ('mixed_heads', coalesce(igst, 0) <> 0 AND (coalesce(cgst, 0) <> 0 OR coalesce(sgst, 0) <> 0))
) rules(rule, broken)
WHERE broken
