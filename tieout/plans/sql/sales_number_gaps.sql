-- uses: sales_rows
WITH split AS (
    SELECT source, business_id, regexp_extract(trim(invoice_no, ' '), '[0-9]*$') AS digits,
        rtrim(trim(invoice_no, ' '), '0123456789') AS before_digits
    FROM sales_rows
),
serials AS (
    SELECT DISTINCT source, business_id, coalesce(@fold(before_digits), '') AS series,
        digits::BIGINT AS serial
    FROM split WHERE length(digits) BETWEEN 1 AND 18
),
gaps AS (
    SELECT business_id, series, serial + 1 AS gap_from,
        lead(serial) OVER (PARTITION BY business_id, series ORDER BY serial) - 1 AS gap_to
    FROM serials WHERE source = 'local'
    QUALIFY gap_to >= gap_from
)
SELECT gaps.*, count(serial) AS on_portal, gap_to - gap_from + 1 - count(serial) AS unaccounted
FROM gaps LEFT JOIN serials
    ON source = 'gov' AND serials.business_id = gaps.business_id AND serials.series = gaps.series
    AND serial BETWEEN gap_from AND gap_to
GROUP BY gaps.business_id, gaps.series, gap_from, gap_to
