-- Every entry of every value block; quotes hide '=' and ';' from the block and entry rules.
WITH marked AS (
    SELECT line_no, line,
           regexp_replace(line, '''[^'']*''', '', 'g') AS bare,
           nullif(regexp_extract(line, '^[ \t]*value[ \t]+([^ \t]+)', 1), '') AS opens
    FROM codebook_lines
), block AS (
    SELECT o.line_no AS open_no, o.opens AS block,
           (SELECT min(c.line_no) FROM marked c
             WHERE c.line_no >= o.line_no AND strpos(c.bare, ';') > 0) AS close_no
    FROM marked o WHERE o.opens IS NOT NULL
), owner AS (
    SELECT m.*, (SELECT max(b.open_no) FROM block b WHERE b.open_no <= m.line_no) AS open_no
    FROM marked m
), inside AS (
    SELECT w.line_no, w.line, b.block
    FROM owner w JOIN block b ON w.open_no = b.open_no
    WHERE b.close_no IS NULL OR w.line_no <= b.close_no
)
SELECT block, line_no,
       trim(replace(regexp_extract(line, '^((?:[^''=]|''[^'']*'')*)=(.*)$', 1), '''', ''), ' ' || chr(9)) AS code,
       CASE WHEN regexp_matches(regexp_extract(line, '^((?:[^''=]|''[^'']*'')*)=(.*)$', 2),
                                '^[^'']*''((?:[^'']|'''')*)''')
            THEN rtrim(replace(regexp_extract(regexp_extract(line, '^((?:[^''=]|''[^'']*'')*)=(.*)$', 2),
                                              '^[^'']*''((?:[^'']|'''')*)''', 1), '''''', ''''), ' ')
       END AS label
FROM inside
WHERE strpos(regexp_replace(line, '''[^'']*''', '', 'g'), '=') > 0
  AND NOT regexp_matches(line, '^[ \t]*/\*')
  AND regexp_matches(line, '^((?:[^''=]|''[^'']*'')*)=(.*)$')
