WITH lines AS $csv_lines,
headers AS (
    SELECT source, file_name, len(names) AS width,
        generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM (
        SELECT *, string_split(regexp_replace(line_text, '^\x{FEFF}', ''), ',') AS names
        FROM lines WHERE line_no = 1
    )
),
cells AS (
    SELECT h.*, l.fields[h.column_no] AS cell
    FROM headers h
    LEFT JOIN lines l ON l.source = h.source AND l.file_name = h.file_name
        AND l.line_no > 1 AND len(l.fields) = h.width
)
SELECT source, file_name, column_no, column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN CASE count(cell)
            WHEN count(try_cast(cell AS INT)) THEN 'int'
            WHEN count(try_cast(cell AS BIGINT)) THEN 'bigint'
            ELSE 'double'
        END
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count
FROM cells GROUP BY ALL
