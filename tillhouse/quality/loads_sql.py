"""DuckDB reference query that tests use to verify the daily load volume report."""

_LOADED_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, _ingest_ts::DATE AS load_date, _source_file FROM {table}"
    for table in (
        "ecommerce_sales",
        "grocery_orders",
        "order_products_prior",
        "order_products_train",
    )
)

DAILY_LOADS = f"""
WITH loaded AS ({_LOADED_ROWS}),
calendar AS (
    SELECT table_name, unnest(generate_series(min(load_date), max(last_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM (SELECT *, max(load_date) OVER () AS last_date FROM loaded) GROUP BY table_name),
days AS (
    SELECT table_name, load_date, count(DISTINCT _source_file) AS num_files, count(_source_file) AS num_rows
    FROM calendar LEFT JOIN loaded USING (table_name, load_date) GROUP BY table_name, load_date),
compared AS (
    SELECT *, (SELECT if(count(*) = 14, sum(num_rows) / 14, NULL) FROM days
               WHERE table_name = d.table_name AND d.load_date - load_date BETWEEN 1 AND 14)::DOUBLE AS usual_rows
    FROM days d)
SELECT *, CASE WHEN num_rows = 0 THEN 'missing' WHEN num_rows < usual_rows / 2 THEN 'low'
               WHEN num_rows > usual_rows * 2 THEN 'high' ELSE 'ok' END AS status
FROM compared
"""
