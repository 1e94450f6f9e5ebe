-- Travel mode dimension: `value modefmt` block up to the first line holding ';'.
WITH opening AS (
    SELECT line_no FROM codebook_lines
    WHERE regexp_extract(line, '^[ \t]*value[ \t]+([^ \t]+)', 1) = 'modefmt'
), block AS (
    SELECT o.line_no AS open_no,
           (SELECT min(c.line_no) FROM codebook_lines c
             WHERE c.line_no >= o.line_no AND strpos(c.line, ';') > 0) AS close_no
    FROM opening o
)
SELECT CAST(trim(regexp_extract(l.line, '^[ \t]*([^=]*?)[ \t]*=', 1), ' ' || chr(9)) AS INTEGER) AS mode_id,
       trim(replace(replace(regexp_extract(l.line, '=[ \t]*.*?''(.*)''', 1), '''', ''), ';', ''), ' ' || chr(9))
           AS mode_name
FROM codebook_lines l JOIN block b ON l.line_no BETWEEN b.open_no AND b.close_no
WHERE regexp_matches(l.line, '^[ \t]*[^=]*?[ \t]*=')
