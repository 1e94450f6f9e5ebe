-- Country dimension: entries of the `value cntyfmt` block up to the first line holding ';'.
WITH opening AS (
    SELECT line_no FROM codebook_lines
    WHERE regexp_extract(line, '^[ \t]*value[ \t]+([^ \t]+)', 1) = 'cntyfmt'
), block AS (
    SELECT o.line_no AS open_no,
           (SELECT min(c.line_no) FROM codebook_lines c
             WHERE c.line_no >= o.line_no AND strpos(c.line, ';') > 0) AS close_no
    FROM opening o
), entry AS (
    SELECT l.line_no,
           trim(regexp_extract(l.line, '^[ \t]*([^=]*?)[ \t]*=', 1), ' ' || chr(9)) AS code,
           trim(replace(regexp_extract(l.line, '=[ \t]*.*?''(.*)''', 1), '''', ''), ' ' || chr(9)) AS label
    FROM codebook_lines l JOIN block b ON l.line_no BETWEEN b.open_no AND b.close_no
    WHERE regexp_matches(l.line, '^[ \t]*[^=]*?[ \t]*=')
)
SELECT CAST(code AS INTEGER) AS country_code,
       CASE WHEN line_no = (SELECT min(line_no) FROM entry)
            THEN regexp_extract(label, '^([^ \t]+)', 1) ELSE label END AS country_name
FROM entry
WHERE strpos(label, 'INVALID') = 0 AND strpos(label, 'Collapsed') = 0
  AND strpos(label, 'No Country Code') = 0
