-- uses: picked_rows
WITH files AS (
    SELECT file_id, lag(file_id) OVER sent AS previous_file_id, business_id, tax_period, kind,
        lead(file_id) OVER sent IS NULL AS is_current
    FROM (SELECT DISTINCT file_id, business_id, tax_period, kind, received_at FROM sheet_rows)
    WINDOW sent AS (PARTITION BY business_id, tax_period, kind ORDER BY received_at, file_id)
),
copies AS (
    SELECT files.*, count(*) FILTER (found.file_id = previous_file_id) AS earlier,
        count(*) FILTER (found.file_id = files.file_id) AS later, sheet_name, cells
    FROM files LEFT JOIN picked_rows found
        ON found.business_id = files.business_id AND src_row >= 1
        AND found.file_id IN (files.file_id, previous_file_id)
    WHERE previous_file_id IS NOT NULL GROUP BY ALL
)
SELECT file_id, previous_file_id, business_id, tax_period, kind,
    sum(least(earlier, later))::BIGINT AS rows_kept,
    sum(later - least(earlier, later))::BIGINT AS rows_added,
    sum(earlier - least(earlier, later))::BIGINT AS rows_removed,
    is_current
FROM copies GROUP BY ALL
