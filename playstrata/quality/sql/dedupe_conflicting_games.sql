SELECT * EXCLUDE (landed_at), count(*) OVER (PARTITION BY GameID) AS records,
       count(DISTINCT (Genre, Publisher, Rating, Game_Length, ReleaseDate))
           OVER (PARTITION BY GameID) AS versions
FROM games_updates
QUALIFY 1 = row_number() OVER (
    PARTITION BY GameID
    ORDER BY landed_at DESC, Genre DESC NULLS LAST, Publisher DESC NULLS LAST,
             Rating DESC NULLS LAST, Game_Length DESC NULLS LAST, ReleaseDate DESC NULLS LAST
)
