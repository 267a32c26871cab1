SELECT * EXCLUDE (line_ok, header_ok) FROM checked_lines WHERE line_ok AND header_ok
