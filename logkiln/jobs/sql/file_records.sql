SELECT file_id, line_no, raw_text, source FROM file_records
