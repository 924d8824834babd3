WITH {layers}
SELECT Genre,
       genre_report.Avg_SessionDuration_minutes AS genre_minutes,
       session_report.Avg_SessionDuration_minutes AS overall_minutes,
       genre_minutes - overall_minutes AS difference_minutes,
       (SELECT count(GameID) FROM silver_games
        WHERE Genre IS NOT DISTINCT FROM genre_report.Genre) AS games
FROM genre_report, session_report
