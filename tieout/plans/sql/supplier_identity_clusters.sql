WITH RECURSIVE sightings AS (
    SELECT DISTINCT gstin, @fold(gstin) AS folded, @fold(name) AS folded_name
    FROM (
        SELECT gstin, particulars AS name FROM purchase_register
        UNION SELECT gstin, trade_name FROM portal_invoices
        UNION SELECT gstin, trade_name FROM portal_notes
    )
    WHERE length(folded) >= 10
),
links AS (
    SELECT a.gstin AS a, b.gstin AS b FROM sightings a JOIN sightings b USING (folded_name)
    UNION
    SELECT a.gstin, b.gstin FROM sightings a JOIN sightings b ON a.folded[3:12] = b.folded[3:12]
    WHERE length(a.folded) = 15 AND length(b.folded) = 15
),
connected AS (
    SELECT gstin, gstin AS member FROM sightings
    UNION SELECT gstin, b FROM connected JOIN links ON a = member
)
SELECT gstin, min(member) AS cluster_gstin, count(*) AS cluster_size FROM connected GROUP BY gstin
