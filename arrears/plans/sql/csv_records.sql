-- Every non-empty line with its problem and a map from header name to value, null where missing.
SELECT line_id, file_name,
    CASE
        WHEN length(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 1 THEN 'open_quote'
        WHEN len(parts[2]) > len(parts[1]) THEN 'too_many_fields'
    END AS problem,
    CASE WHEN problem IS NULL THEN map(parts[1], [
        CASE WHEN field NOT IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN field END
        FOR field IN list_resize(parts[2], len(parts[1]))
    ]) END AS cells
FROM (
    SELECT *, [
        [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^,]*),')
        ]
        FOR text IN [header_text, line_text]
    ] AS parts
    FROM csv_lines
    WHERE line_text <> ''
)
