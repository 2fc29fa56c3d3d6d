"""Constants for the mood study: recorded variables, mood class labels and key columns."""

# Self-reported ratings.
MOOD = "mood"
AROUSAL = "circumplex.arousal"
VALENCE = "circumplex.valence"
RATINGS = (MOOD, AROUSAL, VALENCE)

# Sensor readings and events.
ACTIVITY = "activity"
SCREEN = "screen"
CALL = "call"
SMS = "sms"

# Seconds spent in an app are recorded as "appCat.<category>".
APP_FAMILY = "appCat"
APP_CATEGORIES = (
    "builtin",
    "communication",
    "entertainment",
    "finance",
    "game",
    "office",
    "other",
    "social",
    "travel",
    "unknown",
    "utilities",
    "weather",
)
APP_VARIABLES = tuple(f"{APP_FAMILY}.{category}" for category in APP_CATEGORIES)

SENSOR_VARIABLES = (ACTIVITY, SCREEN, *APP_VARIABLES)
STUDY_VARIABLES = tuple(sorted((*RATINGS, *SENSOR_VARIABLES, CALL, SMS)))

# Labels for mood classes 0, 1 and 2.
CLASS_NAMES = ("Low", "Medium", "High")

# A series is one participant's readings of one variable; a cell is one timestamp in a series.
SERIES_KEYS = ("id", "variable")
CELL_KEYS = ("id", "time", "variable")
TIME_ORDER = ("time", "seq")
