"""Small hand-built feed rows for rule tests (made up for the tests, not real games)."""

import datetime as dt

from dugout.schemas import BATTING_LOG, BOXSCORE_FEED, GAMES, PITCHING_LOG, PROFILE_FEED, SCHEDULE_FEED, TEAMS, VENUES

T0 = dt.datetime(2025, 7, 1, 6, 0, 0)

BATTER_HEADER = (0, "Batters", "pos", "bo", "ab", "r", "h", "2b", "3b", "hr", "rbi", "sb", "bb", "k", "lob", "avg", "obp", "slg", "ops")
PITCHER_HEADER = (0, "Pitchers", "ip", "h", "r", "er", "bb", "k", "hr", "era", "p", "s")


def batter(pid, ab="4", h="1", r="0", lob="1", avg=".250", position="1B", order="100"):
    return (pid, f"Player {pid}", position, order, ab, r, h, "0", "0", "0", "0", "0", "0", "1", lob, avg, ".300", ".400", ".700")


def pitcher(pid, ip="5.2", era="3.50", k="4"):
    return (pid, f"Pitcher {pid}", ip, "3", "1", "1", "1", k, "0", era, "80", "50")


def listing(game_id, day, game_type="R", home=(1, "Club One"), away=(2, "Club Two"), score=("3", "2"),
            inning="9", venue=(100, "Founder's Park"), loaded=None, status="Final"):
    return (game_id, day, game_type, status, home[0], away[0], home[1], away[1], score[0], score[1], inning,
            venue[0], venue[1], loaded or T0)


def boxscore(game_id, home_bat=(), away_bat=(), home_pit=(), away_pit=(), loaded=None, header=True):
    def lst(lines, head):
        if lines is None:
            return None
        return ([head] if header else []) + list(lines)
    return (game_id, loaded or T0, lst(home_bat, BATTER_HEADER), lst(away_bat, BATTER_HEADER),
            lst(home_pit, PITCHER_HEADER), lst(away_pit, PITCHER_HEADER))


def profile(pid, first="Ann", last="Lee", team="Club One", bat="Right", throw="Left", active=True, pos="1B", loaded=None):
    return (pid, loaded or T0, active, first, last, team, pos, bat, throw)


def frames(spark, schedule=(), boxes=(), profiles=()):
    return (
        spark.createDataFrame(list(schedule), SCHEDULE_FEED),
        spark.createDataFrame(list(boxes), BOXSCORE_FEED),
        spark.createDataFrame(list(profiles), PROFILE_FEED),
    )


def stored(spark, games=(), teams=(), venues=(), batting=(), pitching=()):
    return {
        "games": spark.createDataFrame(list(games), GAMES),
        "teams": spark.createDataFrame(list(teams), TEAMS),
        "venues": spark.createDataFrame(list(venues), VENUES),
        "batting_log": spark.createDataFrame(list(batting), BATTING_LOG),
        "pitching_log": spark.createDataFrame(list(pitching), PITCHING_LOG),
    }
