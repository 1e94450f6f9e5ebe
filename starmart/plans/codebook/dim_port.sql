-- Port dimension: `value $portfmt` block up to the first later line that is ';' or ends with it.
WITH opening AS (
    SELECT line_no FROM codebook_lines
    WHERE regexp_extract(line, '^[ \t]*value[ \t]+([^ \t]+)', 1) = '$portfmt'
), block AS (
    SELECT o.line_no AS open_no,
           (SELECT min(c.line_no) FROM codebook_lines c
             WHERE c.line_no > o.line_no AND ends_with(rtrim(c.line, ' ' || chr(9)), ';')) AS close_no
    FROM opening o
), entry AS (
    SELECT trim(replace(regexp_extract(l.line, '^[ \t]*([^=]*?)[ \t]*=', 1), '''', ''), ' ' || chr(9)) AS port_code,
           trim(replace(regexp_extract(l.line, '=[ \t]*.*?''(.*)''', 1), '''', ''), ' ' || chr(9)) AS label
    FROM codebook_lines l JOIN block b ON l.line_no BETWEEN b.open_no AND b.close_no
    WHERE regexp_matches(l.line, '^[ \t]*[^=]*?[ \t]*=')
), city AS (
    SELECT port_code, label, trim(split_part(label, ',', 1), ' ' || chr(9)) AS port_city FROM entry
)
SELECT port_code, port_city FROM city
WHERE strpos(label, ',') > 0
  AND strpos(port_city, 'No PORT Code') = 0 AND strpos(port_city, 'Collapsed') = 0
