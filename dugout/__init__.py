"""dugout: a baseball stats warehouse built on PySpark.

Landed schedule, box-score and player-profile feeds are loaded into game, team,
venue and player dimensions and two append-only game logs; season-to-date
batting and pitching facts and a set of reports are computed from them with
DataFrame operations only.
"""

__version__ = "0.1.0"
