WITH winners AS (
    FROM register_edits
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT * EXCLUDE (loaded_at) FROM purchase_register ANTI JOIN winners USING (line_id)
UNION ALL BY NAME
SELECT * EXCLUDE (edit_id, deleted, edited_at, loaded_at), edit_id AS last_edit_id
FROM winners WHERE NOT deleted
