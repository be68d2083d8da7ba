SELECT table_name, min(date) AS first_date, max(date) AS latest_date, count(rows.table_name) AS row_count,
    count(rows.table_name) - count(date) AS undated_rows
FROM (SELECT table_name FROM {{declared_fields}} WHERE column_name = 'date')
LEFT JOIN {{dated_rows}} AS rows USING (table_name)
GROUP BY table_name
