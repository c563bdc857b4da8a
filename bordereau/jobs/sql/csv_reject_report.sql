-- uses: examined_lines
SELECT file_name, line_no, reason, bad_column FROM examined_lines WHERE reason IS NOT NULL
