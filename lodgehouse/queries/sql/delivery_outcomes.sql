SELECT file_id, entity, file_name, delivered_at, run_no,
    greatest(len(list_filter(string_split(content, chr(10)),
        lambda line: trim(line, ' ' || chr(9) || chr(13) || chr(65279)) != '')) - 1, 0) AS records,
    CASE WHEN file_name NOT LIKE '%.csv' THEN 'not_csv'
        WHEN contains('/' || file_name, '/_') OR contains('/' || file_name, '/.') THEN 'hidden'
        WHEN run_no > min(run_no) OVER (PARTITION BY entity, file_name) THEN 'ignored'
        WHEN 1 = row_number() OVER (
            PARTITION BY entity, file_name, run_no ORDER BY delivered_at DESC, file_id DESC)
            THEN 'ingested'
        ELSE 'overwritten' END AS outcome
FROM landing_files JOIN runs ON delivered_at >= since AND delivered_at < until
