SELECT file_name, line_no, reason, line FROM ${event_records} WHERE reason IS NOT NULL
