-- uses: purchase_rows
SELECT source, load_day, count(*) AS row_count,
    count(*) FILTER (date_diff('month', tax_period, load_day) >= 2) AS late_rows,
    coalesce(sum(taxable_value), 0)::DECIMAL(28, 2) AS taxable_value,
    min(tax_period) AS oldest_period
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_day FROM purchase_rows)
GROUP BY ALL
