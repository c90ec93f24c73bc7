"""Month arithmetic on run parameters, so date filters are pushed down to scans as literals."""

from calendar import monthrange
from datetime import date, timedelta


def yesterday() -> date:
    return date.today() - timedelta(days=1)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after the one containing ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


def year_start(day: date, offset: int = 0) -> date:
    return date(day.year + offset, 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` through that of ``end``."""
    count = (end.year - start.year) * 12 + end.month - start.month + 1
    return [month_start(start, offset) for offset in range(count)]


def snapshot_key(day: date) -> int:
    """Return the yyyymmdd key of the month-end snapshot that covers ``day``."""
    return int(f"{month_end(day):%Y%m%d}")
