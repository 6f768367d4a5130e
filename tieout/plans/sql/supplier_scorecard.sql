-- uses: supplier_months
WITH lags AS (
    SELECT gstin, list_sort(list(lag)) AS lags
    FROM (
        SELECT gstin, (@purchase_date(filing_date) - @purchase_date(invoice_date))::INTEGER AS lag
        FROM portal_invoices
    )
    WHERE lag IS NOT NULL GROUP BY gstin
),
months AS (
    SELECT gstin, count(DISTINCT business_id) AS businesses, count(*) AS supplier_months,
        count(*) FILTER (fails) AS failed, count(*) FILTER (gov_rows = 0) AS not_on_portal
    FROM supplier_months GROUP BY gstin
)
SELECT months.*, lags[(len(lags) + 1) // 2] AS median_lag_days, lags[-1] AS max_lag_days
FROM months LEFT JOIN lags USING (gstin)
