SELECT file_id, line_no, line FROM trimmed_lines
