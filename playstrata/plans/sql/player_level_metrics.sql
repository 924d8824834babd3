WITH {layers}
SELECT * FROM level_report
