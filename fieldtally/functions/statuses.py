"""Interview statuses, their report buckets, and fieldwork labels."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fieldtally.functions.cleaning import PART_ONE_DONE, normalize_end_part_code

# Normalizes string constants to match the data: ``str`` for unchanged data, ``str.lower`` for lowercased data.
StringNormalizer = Callable[[str], str]

# Status codes of the questionnaire platform.
DISQUALIFIED = 1
OVER_QUOTA = 2
COMPLETED = 3
UNFINISHED = 4

# Status names of the in-house system, keyed by status code.
STATUS_NAMES = {
    COMPLETED: "COMPLETED",
    DISQUALIFIED: "DISQUALIFIED",
    OVER_QUOTA: "OVERQUOTA",
    UNFINISHED: "ACTIVE",
}

# Fieldwork labels by segment and interview mode; None matches any mode.
SEGMENT_LABELS = (
    ("DAM", None, "Online DAM"),
    ("ES", "Online", "online - inhouse"),
    ("External", None, "Offline - street intercept"),
    ("ES", "Offline", "Offline - F2F"),
)

IN_HOUSE_BUCKETS = ("completed", "disqualified", "over_quota", "in_progress")
BUCKETS = (*IN_HOUSE_BUCKETS, "part_one_only")


def is_known_status(status: Column) -> Column:
    return status.isNotNull() & status.isin(*STATUS_NAMES)


def status_bucket(status: Column, end_part_code: Column) -> Column:
    """Map a status and end-part code to a report bucket, or null if none applies."""
    return (
        when(status == COMPLETED, "completed")
        .when(status == DISQUALIFIED, "disqualified")
        .when(status == OVER_QUOTA, "over_quota")
        .when((status == UNFINISHED) & end_part_code.isNull(), "in_progress")
        .when(
            (status == UNFINISHED) & (end_part_code == PART_ONE_DONE), "part_one_only"
        )
    )


def stored_status_bucket() -> Column:
    """Return the report bucket of a status table row."""
    return status_bucket(col("status"), col("end_part_code"))


def exported_status_bucket() -> Column:
    """Return the report bucket of an exported row, normalizing its end-part code as for storage."""
    return status_bucket(col("status"), normalize_end_part_code(col("end_part_code")))


def parse_status_name(status_name: Column, normalize: StringNormalizer = str) -> Column:
    """Map an in-house status name to its code, or null if the name is unknown."""
    return coalesce(
        *(
            when(status_name == normalize(known_name), code)
            for code, known_name in STATUS_NAMES.items()
        )
    )


def segment_label(
    segment: Column, mode: Column, normalize: StringNormalizer = str
) -> Column:
    """Map a segment and interview mode to a fieldwork label, or null if none matches."""
    labels = []
    for known_segment, known_mode, label in SEGMENT_LABELS:
        condition = segment == normalize(known_segment)
        if known_mode is not None:
            condition &= mode == normalize(known_mode)
        labels.append(when(condition, label))
    return coalesce(*labels)


def bucket_counts(
    bucket: Column, names: Iterable[str] = BUCKETS, weight: Column | int = 1
) -> list[Column]:
    """Build one aggregate per bucket name that sums ``weight`` over its rows, defaulting to 0."""
    return [
        coalesce(F.sum(when(bucket == name, weight)), lit(0)).alias(name)
        for name in names
    ]
