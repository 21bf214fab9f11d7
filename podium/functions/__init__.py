"""Column functions: built-in Spark expressions only, so they run inside codegen."""

from podium.functions.dates import parse_feed_date
from podium.functions.text import session_key, speaker_names, norm_lower
from podium.functions.times import time_of_day_seconds, time_of_day_minutes, stamp_on_date

__all__ = [
    "parse_feed_date",
    "session_key",
    "speaker_names",
    "norm_lower",
    "time_of_day_seconds",
    "time_of_day_minutes",
    "stamp_on_date",
]
