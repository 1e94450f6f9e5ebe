-- Numbered code book lines.
SELECT line_no, line FROM codebook_lines
