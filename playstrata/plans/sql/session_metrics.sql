WITH {layers}
SELECT * FROM session_report
