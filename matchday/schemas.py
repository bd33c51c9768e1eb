"""Record and table schemas, declared once.

Every other check (decoding, validation, table conformance) derives from
these lists, so a field is added in one place.
"""

from __future__ import annotations

# Match record carried on the matches topic, in message order.
MATCH_FIELDS = (
    ("match_id", "int"),
    ("home_team", "string"),
    ("away_team", "string"),
    ("home_score", "int"),
    ("away_score", "int"),
    ("league", "string"),
    ("country", "string"),
    ("match_date", "string"),
    ("status", "string"),
)

# Fields of a match message that may be null (a match not yet scored).
MATCH_NULLABLE = ("home_score", "away_score")

# Standing record carried on the standings topic, in message order.
STANDING_FIELDS = (
    ("team", "string"),
    ("league", "string"),
    ("country", "string"),
    ("rank", "int"),
    ("points", "int"),
    ("wins", "int"),
    ("draws", "int"),
    ("losses", "int"),
    ("goals_for", "int"),
    ("goals_against", "int"),
    ("goal_diff", "int"),
    ("season", "int"),
    ("form", "string"),
)

STANDING_NULLABLE = ("form",)

# Identity of a team within a competition.
STANDING_KEY = ("country", "league", "season", "team")

# Columns of the topic logs (the shape of a Kafka record).
TOPIC_LOG_DDL = (
    "key binary, value binary, topic string, partition int, "
    "offset bigint, timestamp timestamp"
)

MATCHES_TABLE_COLUMNS = (
    "match_id", "home_team", "away_team", "home_score", "away_score",
    "league", "country", "match_date", "status", "ingested_at",
)
MATCHES_TABLE_DDL = (
    "match_id bigint, home_team string, away_team string, home_score int, "
    "away_score int, league string, country string, match_date date, "
    "status string, ingested_at timestamp"
)
# The topic position of the message last applied to a match, kept beside its row.
# Columns a merge refreshes, beside the load time, for an id that is already stored.
MERGE_UPDATED = ("home_score", "away_score", "status")
APPLIED_POSITION = ("applied_offset", "applied_partition")
MATCHES_STATE_DDL = MATCHES_TABLE_DDL + ", applied_offset bigint, applied_partition int"

STANDINGS_TABLE_COLUMNS = (
    "team", "league", "country", "rank", "points", "wins", "draws", "losses",
    "goals_for", "goals_against", "goal_diff", "season", "computed_date",
    "ingested_at",
)
STANDINGS_TABLE_DDL = (
    "team string, league string, country string, rank int, points int, "
    "wins int, draws int, losses int, goals_for int, goals_against int, "
    "goal_diff int, season int, computed_date date, ingested_at timestamp"
)

TEAM_METRICS_TABLE_COLUMNS = (
    "team", "league", "form_last5", "win_rate", "avg_goals_scored",
    "avg_goals_conceded", "total_matches", "computed_date", "created_at",
)
TEAM_METRICS_TABLE_DDL = (
    "team string, league string, form_last5 string, win_rate double, "
    "avg_goals_scored double, avg_goals_conceded double, total_matches int, "
    "computed_date date, created_at timestamp"
)

API_RESPONSES_DDL = (
    "response_id bigint, endpoint string, league_id int, season int, "
    "http_status int, body string, fetched_at timestamp"
)


def ddl(fields) -> str:
    """Spark DDL text for a field list."""
    return ", ".join(f"{name} {typ}" for name, typ in fields)


def names(fields) -> list[str]:
    return [name for name, _ in fields]
