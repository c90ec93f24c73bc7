"""Default run time and as-of date for named queries.

Named queries must be reproducible, so they never read the system clock. Jobs do: their as-of date
defaults to yesterday.
"""

from datetime import datetime, timedelta

RUN_TIME = datetime(2025, 6, 18, 8, 0)
AS_OF = RUN_TIME.date() - timedelta(days=1)
