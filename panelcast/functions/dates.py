"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, weekday, when

ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def format_iso_date(date_col: Column) -> Column:
    """Format a date or timestamp as yyyy-MM-dd."""
    return date_col.cast("date").cast("string")


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before the given date."""
    return date_sub(date_col, weekday(date_col))
