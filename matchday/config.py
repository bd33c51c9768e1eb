"""Fixed settings of the feed and the stored tables."""

# Leagues and season the daily ingest requests from the API.
CONFIGURED_LEAGUES = (39, 140, 135)
CONFIGURED_SEASON = 2024

# Topic names of the two message logs.
MATCHES_TOPIC = "matches-raw"
STANDINGS_TOPIC = "standings-raw"

# Text length limits of the stored tables (VARCHAR sizes of the schema).
NAME_MAX_LENGTH = 100
STATUS_MAX_LENGTH = 50
FORM_MAX_LENGTH = 5

# Number of recent results shown per team in the form grid, and the
# column titles of its five cells, oldest first.
FORM_SLOTS = 5
FORM_SLOT_NAMES = ("Match -4", "Match -3", "Match -2", "Match -1", "Latest")

# Points a form letter is worth in the form grid; anything else scores 0.
FORM_LETTER_POINTS = {"W": 3, "D": 1}

# Report sizes: top scoring teams chart and form grid.
TOP_SCORING_K = 10
FORM_GRID_K = 15

# Number of finished matches the API returns per league and season.
LAST_FINISHED_K = 10

# A season starts in this month; earlier months belong to the previous one.
SEASON_START_MONTH = 7
