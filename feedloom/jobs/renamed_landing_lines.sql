-- Landing lines with the first two columns renamed.
SELECT file_path AS ruta, line_no AS num_linea, line FROM landing_lines
