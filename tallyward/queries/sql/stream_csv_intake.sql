SELECT DISTINCT * EXCLUDE (file_name, line_no, line_ok, header_ok) FROM checked_lines WHERE line_ok
