SELECT DISTINCT * FROM $delivered_lines
