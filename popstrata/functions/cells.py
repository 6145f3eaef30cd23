"""Column expressions for parsing and classifying cell values from the statistics API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from popstrata.functions.numbers import parse_double, is_finite

# Value that identifies the header row at the start of every API response.
HEADER_VALUE = "Valor"
# Territory code for the whole country.
COUNTRY_CODE = "0"
# Placeholders the API returns instead of a number, mapped to their meanings.
VALUE_MARKERS = {
    "": "blank",
    "-": "nil",
    "..": "not_applicable",
    "...": "not_available",
    "X": "withheld",
}


def is_data_row(value: Column) -> Column:
    """Return true for non-header rows. A null value yields null, so filters drop it too."""
    return value != HEADER_VALUE


def is_year(column: str) -> Column:
    """Return true for exactly four digits, which limits every time series to 10,000 years."""
    return F.col(column).rlike(r"\A[0-9]{4}\z")


def parse_year(column: str) -> Column:
    """Parse a four-digit year as an integer."""
    return F.col(column).try_cast("int")


def format_year(year: Column | str) -> Column:
    """Format a year as a zero-padded four-digit string."""
    year_col = F.col(year) if isinstance(year, str) else year
    return F.lpad(year_col.cast("string"), 4, "0")


def extract_region_code(column: str) -> Column:
    """Extract the region code (first character) from a territory code."""
    return F.substring(column, 1, 1)


def extract_state_code(column: str) -> Column:
    """Extract the state code (first two characters) from a territory code."""
    return F.substring(column, 1, 2)


def classify_value(column: str) -> Column:
    """Classify a cell value as 'null', 'header', 'number', a marker category, or 'garbled'."""
    category = (
        F.when(F.isnull(column), "null")
        .when(F.col(column) == HEADER_VALUE, "header")
        .when(is_finite(parse_double(column)), "number")
    )
    for marker, label in VALUE_MARKERS.items():
        category = category.when(F.trim(column) == marker, label)
    return category.otherwise("garbled")
