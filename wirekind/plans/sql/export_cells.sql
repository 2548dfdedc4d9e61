-- One row per cell of the packet exports: its place in the line and its text, null if empty.
WITH written AS (
    SELECT export_file, line_no, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM export_lines WHERE line_text <> '' OR line_no = 1
), flat AS (
    SELECT export_file, line_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM written
)
SELECT export_file, line_no, place, nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '') AS cell
FROM flat
