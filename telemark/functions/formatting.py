"""Text forms used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_whole(value: Column) -> Column:
    """A number rounded half-to-even to a whole, digits grouped by three with spaces.

    1234567.5 gives '1 234 568'; null stays null.
    """
    return F.translate(F.format_number(F.bround(value, 0), 0), ",", " ")


def fixed_decimal(value: Column, places: int = 7) -> Column:
    """A decimal in plain notation with a fixed number of places."""
    return F.format_string(f"%.{places}f", value)
