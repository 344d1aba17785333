"""Random small logs (NULL stats, repeated dates, unknown games) against a plain-Python fact."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dugout.plans import facts
from dugout.schemas import BATTING_LOG, GAMES

STATS = ["ab", "runs", "hits", "doubles", "triples", "hr", "rbi", "sb", "bb", "k"]

stat = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
line = st.tuples(
    st.integers(min_value=1, max_value=3),                # player
    st.integers(min_value=1, max_value=12),               # game
    st.lists(stat, min_size=len(STATS), max_size=len(STATS)),
)


def game_date(game: int) -> dt.date:
    # Games 1-6 in 2024, 7-12 in 2025, two games per date.
    year = 2024 if game <= 6 else 2025
    return dt.date(year, 5, 1 + (game - 1) % 6 // 2)


def brute_force(lines, known):
    out = {}
    counted = [(p, g, s) for p, g, s in lines if g in known]
    for p, g, _ in counted:
        day = game_date(g)
        mine = [(gg, s) for pp, gg, s in counted if pp == p and game_date(gg).year == day.year and game_date(gg) <= day]
        totals = []
        for i in range(len(STATS)):
            vals = [s[i] for _, s in mine if s[i] is not None]
            totals.append(sum(vals) if vals else None)
        ab, bb, hits = totals[0], totals[8], totals[2]
        pa = None if ab is None or bb is None else ab + bb
        avg = None if pa in (None, 0) or hits is None else hits / pa
        out[(p, day)] = (len(mine), *totals, avg)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25, unique_by=lambda x: (x[0], x[1])), st.sets(st.integers(1, 12), min_size=1))
def test_fact_matches_brute_force(spark, lines, known):
    log = spark.createDataFrame(
        [(p, game_date(g), g, 1, 2, 1, "1B", 100, *s, 0, None, None, None, None) for p, g, s in lines], BATTING_LOG
    )
    games = spark.createDataFrame([(g, 1, 2, 0, 0, 1, game_date(g), 9, 1) for g in known], GAMES)
    got = {
        (r.player_id, r.game_date): (r.games_played, *[r[c] for c in STATS], r.avg)
        for r in facts.batting_to_date(log, games).collect()
    }
    expected = brute_force(lines, known)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert g[:-1] == v[:-1]
        assert (g[-1] is None and v[-1] is None) or abs(g[-1] - v[-1]) < 1e-12
