-- Every non-empty line of every delivered file with its cleaned fields. The header is line 0.
WITH files AS (
    SELECT * EXCLUDE (csv_text),
        [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') IF line <> '']
            AS lines
    FROM inbox_files
), lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS line_no FROM files
)
SELECT * EXCLUDE (line),
    [regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS fields
FROM lines
