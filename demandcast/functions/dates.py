"""Column expressions for parsing sale dates and computing month indices."""

from pyspark.sql import Column
from pyspark.sql.functions import month, regexp_replace, when, year

# Full-string match of dd.MM.yyyy for the years 1900 to 9999.
_SALE_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.(19[0-9]{2}|[2-9][0-9]{3})\z"


def parse_sale_date(text: Column) -> Column:
    """Parse a ``dd.MM.yyyy`` string as a date. Return null if it is malformed or not a valid calendar date."""
    return when(
        text.rlike(_SALE_DATE_PATTERN),
        regexp_replace(text, _SALE_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def month_index(date_col: Column, first_year: int) -> Column:
    """Return the month index of a date, where January of ``first_year`` is 0."""
    return (year(date_col) - first_year) * 12 + month(date_col) - 1
