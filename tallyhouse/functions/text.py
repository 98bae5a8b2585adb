"""String helpers for cleaning and splitting names, emails and items."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

# Placeholders for missing names and emails in Silver and downstream layers.
UNKNOWN_NAME = "Unknown"
UNKNOWN_EMAIL = "unknown@unknown.com"

_ACCENTED = "áàâãçéêíóôõúüÁÀÂÃÇÉÊÍÓÔÕÚÜ"
_UNACCENTED = "aaaaceeiooouuAAAACEEIOOOUU"


def is_missing(text: Column | str) -> Column:
    """Return true for null, empty or space-only strings. Tabs do not count as spaces."""
    return coalesce(trim(text), lit("")) == ""


def trim_and_lower(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower(trim(text))


def normalize_text(text: Column | str) -> Column:
    """Collapse consecutive spaces and tabs into a single space, then trim and lowercase."""
    return trim_and_lower(regexp_replace(text, "[ \t]+", " "))


def clean_name(name: Column | str) -> Column:
    """Trim a name, replacing null or blank values with `UNKNOWN_NAME`."""
    return when(is_missing(name), UNKNOWN_NAME).otherwise(trim(name))


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email. Nulls become `UNKNOWN_EMAIL`; blanks become empty strings."""
    return coalesce(trim_and_lower(email), lit(UNKNOWN_EMAIL))


def split_name(name: Column | str) -> dict[str, Column]:
    """Split on each space into first_name and last_name (the second token, not the final one)."""
    parts = split(name, " ", 3)
    return {"first_name": get(parts, 0), "last_name": get(parts, 1)}


def split_item(item: Column | str) -> dict[str, Column]:
    """The trimmed first and second piece of an item such as 'Trail Bike, 42'."""
    parts = split(item, ",", 3)
    return {"item_name": trim(get(parts, 0)), "item_size": trim(get(parts, 1))}


def strip_accents(text: Column | str) -> Column:
    """Remove Portuguese accents. Returns an empty string for null."""
    return translate(coalesce(text, lit("")), _ACCENTED, _UNACCENTED)


def extract_words(text: Column | str) -> Column:
    """Strip accents and extract alphanumeric tokens. Returns an empty array for null."""
    return regexp_extract_all(strip_accents(text), lit(r"[\p{L}\p{N}]+"), 0)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of true conditions in order, or an empty string if none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
