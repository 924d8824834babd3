WITH {layers}
SELECT * FROM genre_report
