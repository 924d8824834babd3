from collections import Counter
from itertools import pairwise

import pytest

from playstrata.analytics import queries
from tests.brute_force import solve_page_rank
from tests.comparison import collect_rows, fetch_sql_rows

PLAYS_SQL = """
    WITH {layers}
    SELECT PlayerID, start_at, GameID FROM activity
    WHERE PlayerID IS NOT NULL AND start_at IS NOT NULL AND GameID IS NOT NULL
"""


def test_flow_rank_matches_exact_page_rank(spark, any_dir):
    plays = sorted(fetch_sql_rows(PLAYS_SQL, any_dir))
    transitions = Counter(
        (previous[2], current[2])
        for previous, current in pairwise(plays)
        if previous[0] == current[0] and previous[2] != current[2]
    )
    outgoing, incoming = (
        Counter(edge[endpoint] for edge in transitions.elements())
        for endpoint in (0, 1)
    )
    ranks = solve_page_rank(sorted({game_id for *_, game_id in plays}), transitions)
    assert collect_rows(queries.game_flow_rank(spark, any_dir)) == [
        (game_id, incoming[game_id], outgoing[game_id], pytest.approx(rank, rel=0.001))
        for game_id, rank in ranks.items()
    ]
