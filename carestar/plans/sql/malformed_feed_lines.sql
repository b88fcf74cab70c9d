SELECT file_name, line_no, field_count, expected_count FROM bad_lines
