-- Any one record of a game may stand, so this holds where a game's records agree.
WITH {landing},
games_info AS (SELECT DISTINCT ON (GameID) * FROM landed_games),
players_activity AS (SELECT * FROM landed_activity),
{layers}
SELECT * FROM stacked_reports
