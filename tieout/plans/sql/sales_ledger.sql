-- uses: sales_rows
SELECT * EXCLUDE (exact_taxable, loaded_at, identity) FROM sales_rows
