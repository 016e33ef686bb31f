SELECT file_id, line_no, taken_from, raw_text FROM file_records
