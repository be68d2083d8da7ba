SELECT table_name, count(rows.table_name) AS row_count, count(DISTINCT product_id) AS product_count,
    min(date) AS first_date, max(date) AS latest_date, (max(date) - {{cutoff}})::INTEGER AS days_after_cutoff,
    count(*) FILTER (date > {{cutoff}}) AS rows_after_cutoff
FROM (SELECT table_name FROM {{declared_fields}} WHERE column_name = 'date')
LEFT JOIN {{dated_rows}} AS rows USING (table_name)
GROUP BY table_name
