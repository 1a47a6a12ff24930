"""Column expressions that clean and normalize exported values for storage."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    rtrim,
    split,
    substr,
    transform,
    translate,
    trim,
    when,
)

PART_ONE_DONE = 1
NO_PANEL_NUMBER = 0


def respondent_id() -> Column:
    """Return the ID captured in the questionnaire, falling back to the survey link's ID."""
    return coalesce("id_temp", "id")


def normalize_end_part_code(code: Column) -> Column:
    """Keep ``PART_ONE_DONE`` and map every other end-part code to null."""
    return when(code == PART_ONE_DONE, lit(PART_ONE_DONE))


def normalize_panel_number(number: Column) -> Column:
    """Replace the placeholder panel number with null."""
    return when(number != NO_PANEL_NUMBER, number)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def case_insensitive_key(text: Column) -> Column:
    """Build a comparison key that emulates a database collation ignoring ASCII case and trailing spaces."""
    return rtrim(ascii_lower(text))


def parse_marker_tags(markers: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty tags, in order of first occurrence."""
    return array_distinct(
        array_remove(transform(split(markers, ","), lambda tag: trim(tag)), "")
    )


def extract_marker_value(
    markers: Column, name: str, default: str = "unknown"
) -> Column:
    """Return the value of the first tag prefixed with ``name:``, or ``default`` if there is none."""
    tag = regexp_extract(markers, rf"(?:\A|,) *(\Q{name}\E:[^,]*)", 1)
    return when(tag != "", rtrim(substr(tag, lit(len(name) + 2)))).otherwise(default)
