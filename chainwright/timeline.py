"""Default dates and timestamps for the built-in jobs.

Jobs take their dates as arguments and never read the system clock, so reruns are deterministic.
"""

import datetime as dt

# The quote history contains the fetches before this timestamp.
HISTORY_CUTOFF = dt.datetime(2025, 6, 27, tzinfo=dt.UTC)

# Last day of the history. It is held out of model training and backfilled in the quality log.
LAST_HISTORY_DAY = dt.date(2025, 6, 26)

# Fetch date of the landing files, and the timestamp of that day's first load.
LANDING_DAY = dt.date(2025, 6, 27)
MIDDAY_LOAD_AT = dt.datetime(2025, 6, 27, 17, tzinfo=dt.UTC)

# Times at which that day's landing files are appended to the table before compaction.
APPEND_TIMESTAMPS = tuple(
    dt.datetime(2025, 6, 27, hour, tzinfo=dt.UTC) for hour in (16, 18)
)

# Fetch date of the unprocessed vendor responses.
VENDOR_DATE = dt.date(2025, 6, 30)

# A later date on which the landing files are reprocessed.
RERUN_DATE = dt.date(2025, 7, 21)
