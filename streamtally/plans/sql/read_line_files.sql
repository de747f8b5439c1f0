SELECT file_name, line_no, arrival_ts, line AS value FROM line_files
