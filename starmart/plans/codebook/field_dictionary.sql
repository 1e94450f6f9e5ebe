-- Field notes of comments opened and closed on one line: `/* FIELD - description */`.
SELECT line_no,
       regexp_extract(line, '/\*[ \t]+(.+?)[ \t]+-[ \t]+(.*?)[ \t]+\*/$', 1) AS field,
       trim(regexp_extract(line, '/\*[ \t]+(.+?)[ \t]+-[ \t]+(.*?)[ \t]+\*/$', 2), ' ' || chr(9)) AS description
FROM codebook_lines
WHERE strpos(line, '/*') > 0 AND ends_with(line, '*/')
  AND regexp_matches(line, '/\*[ \t]+(.+?)[ \t]+-[ \t]+(.*?)[ \t]+\*/$')
