WITH {layers}
SELECT * FROM stacked_reports
