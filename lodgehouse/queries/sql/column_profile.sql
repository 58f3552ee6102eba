WITH counted AS (
    SELECT entity, column_name, raw_value, fails, count(*) AS n FROM raw_values GROUP BY ALL
),
fields AS (
    SELECT table_name[5:] AS entity, column_name FROM ${schema_report} WHERE NOT is_audit
)
SELECT entity, column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (raw_value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (fails), 0)::BIGINT AS unparseable_rows,
    count(raw_value) AS distinct_values, max(length(raw_value))::INT AS max_length,
    first(raw_value ORDER BY n DESC, raw_value) FILTER (raw_value IS NOT NULL) AS top_value,
    max(n) FILTER (raw_value IS NOT NULL) AS top_count
FROM fields LEFT JOIN counted USING (entity, column_name) GROUP BY ALL
