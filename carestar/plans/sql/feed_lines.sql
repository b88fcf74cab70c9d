, chosen_delivery AS (
    SELECT file_name, min(delivery_id) AS delivery_id FROM feed_files GROUP BY file_name
),
feed_lines AS (
    SELECT f.file_name, f.line_no, regexp_replace(f.line, '\r$', '') AS text,
           CASE WHEN starts_with(f.file_name, 'hospital_general_') THEN 38
                WHEN starts_with(f.file_name, 'unplanned_visits_') THEN 20
                WHEN starts_with(f.file_name, 'timely_care_') THEN 16 END AS expected_count
    FROM feed_files f JOIN chosen_delivery c ON c.file_name = f.file_name AND c.delivery_id = f.delivery_id
),
parsed_lines AS (
    SELECT file_name, line_no, expected_count,
           CASE WHEN regexp_full_match(text || ',', '((?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?),)+') THEN
               list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|(?:[^,"][^,]*)?),', 1),
                   lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                    ELSE x END, ''))
           END AS fields
    FROM feed_lines
    WHERE line_no > 1 AND text <> '' AND expected_count IS NOT NULL
),
bad_lines AS (
    SELECT file_name, line_no, CAST(len(fields) AS INTEGER) AS field_count, expected_count
    FROM parsed_lines
    WHERE fields IS NULL OR len(fields) <> expected_count
),
accepted_lines AS (
    SELECT * FROM parsed_lines p WHERE NOT EXISTS (SELECT 1 FROM bad_lines b WHERE b.file_name = p.file_name)
)
