-- Visa groups: `N = NAME` lines inside the comment opened by `/* I94VISA`, up to its `*/`.
WITH opening AS (
    SELECT line_no FROM codebook_lines WHERE regexp_matches(line, '^/\*[ \t]*I94VISA\b')
), block AS (
    SELECT o.line_no AS open_no,
           (SELECT min(c.line_no) FROM codebook_lines c
             WHERE c.line_no >= o.line_no AND strpos(c.line, '*/') > 0) AS close_no
    FROM opening o
)
SELECT CAST(regexp_extract(l.line, '^[ \t]*([0-9]+)[ \t]*=', 1) AS INTEGER) AS visa_id,
       trim(replace(regexp_extract(l.line, '^[ \t]*[0-9]+[ \t]*=[ \t]*(.*)$', 1), '''', ''), ' ' || chr(9)) AS visa_type
FROM codebook_lines l JOIN block b ON l.line_no BETWEEN b.open_no AND b.close_no
WHERE regexp_matches(l.line, '^[ \t]*[0-9]+[ \t]*=')
