"""Display formats for dates and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date patterns used by the shop's screens and exports.
DAY_LABEL = "MMM d"  # chart axis, e.g. 'Jun 3'
REPORT_DATE = "MMM d, yyyy"  # report caption, e.g. 'Jun 3, 2024'
LONG_DATE = "MMMM d, yyyy"  # receipt, e.g. 'June 3, 2024'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_label(c: str | Column) -> Column:
    """English month abbreviation and unpadded day: 'Jun 3'."""
    return F.date_format(_col(c), DAY_LABEL)


def clock_text(c: str | Column) -> Column:
    """Twelve-hour clock time: '2:05 PM'."""
    hour = F.hour(_col(c))
    shown = ((hour + 11) % 12 + 1).cast("string")
    return F.concat(shown, F.lit(":"), F.lpad(F.minute(_col(c)).cast("string"), 2, "0"), F.when(hour < 12, " AM").otherwise(" PM"))


def _moment(c: str | Column, day: str, between: str) -> Column:
    # The day and the clock time are formatted apart: date_format on a time without a zone
    # would read it in the session's zone and move times that a clock change skips.
    return F.concat(F.date_format(_col(c).cast("date"), day), F.lit(between), clock_text(c))


def report_datetime(c: str | Column) -> Column:
    """Report line: 'Jun 3, 2024 2:05 PM'."""
    return _moment(c, REPORT_DATE, " ")


def recent_datetime(c: str | Column) -> Column:
    """List of recent sales: 'Jun 3, 2:05 PM'."""
    return _moment(c, DAY_LABEL, ", ")


def receipt_datetime(c: str | Column) -> Column:
    """Receipt: 'June 3, 2024 2:05 PM'."""
    return _moment(c, LONG_DATE, " ")


def list_datetime(c: str | Column) -> Column:
    """Sales list: '2024-06-03 14:05'."""
    return F.substring(_col(c).cast("string"), 1, 16)


def export_datetime(c: str | Column) -> Column:
    """CSV, JSON and searches: '2024-06-03 14:05:00'."""
    return F.substring(_col(c).cast("string"), 1, 19)


def money_text(c: str | Column) -> Column:
    """'$' and the amount rounded half-up to cents with comma separators.

    ``format_number`` rounds half-even, so the amount is rounded first. A
    negative amount reads '$-12.50'.
    """
    return F.concat(F.lit("$"), F.format_number(F.round(_col(c), 2), 2))
