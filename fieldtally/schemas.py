"""Input table schemas and schema enforcement."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Columns = Mapping[str, str]

ONLINE = "online"
OFFLINE = "offline"
CHANNELS = (ONLINE, OFFLINE)

EXPORT_SCHEMA = {
    "record": "bigint",
    "uuid": "string",
    "date_text": "string",
    "id_temp": "string",
    "id": "string",
    "status": "int",
    "end_part_code": "int",
    "markers": "string",
}

SAMPLE_SCHEMA = {
    "id": "string",
    "sample_source": "string",
    "pp_resp_id": "bigint",
    "is_test": "int",
}

REPAIRED_SCHEMA = {
    "record": "bigint",
    "uuid": "string",
    "date_text": "string",
    "id_temp": "string",
    "id": "string",
    "status": "int",
    "end_part_code": "int",
    "sample_source": "string",
    "pp_resp_id": "bigint",
    "is_test": "int",
    "markers": "string",
}

STATUS_SCHEMA = {
    "respondent_id": "string",
    "pp_resp_id": "bigint",
    "sample_source": "string",
    "status": "int",
    "end_part_code": "int",
    "completion_ts": "timestamp_ntz",
    "completion_date": "date",
    "updated_at": "timestamp_ntz",
    "wave": "string",
}

FILE_TABLE_SCHEMA = {
    "file_path": "string",
    "folder": "string",
    "file_name": "string",
    "mtime": "timestamp_ntz",
    "file_bytes": "binary",
}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "responses": {
        "row_no": "bigint",
        "snapshot_date": "date",
        "channel": "string",
        **EXPORT_SCHEMA,
    },
    "sample_frame": {"frame_row_no": "bigint", "channel": "string", **SAMPLE_SCHEMA},
    "invited": {"respondent_id": "string"},
    "status_state": STATUS_SCHEMA,
    "survey_info": {
        "id": "string",
        "survey_type": "string",
        "survey_status": "string",
        "completion_date": "date",
        "last_update_ts": "timestamp_ntz",
    },
    "segments": {"id": "string", "segment_name": "string"},
    "landing_files": FILE_TABLE_SCHEMA,
    "export_archives": FILE_TABLE_SCHEMA,
    "sample_workbooks": {"folder": "string", "file_bytes": "binary"},
    "run_events": {
        "seq": "bigint",
        "log_id": "string",
        "task_id": "bigint",
        "status": "int",
        "message": "string",
        "event_ts": "timestamp_ntz",
    },
    "prerequisites": {
        "gated_task_id": "bigint",
        "rule_name": "string",
        "task_id": "bigint",
        "allowed_status": "array<int>",
    },
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
    "backchecks": {
        "check_no": "bigint",
        "channel": "string",
        "record": "bigint",
        "checked_at": "timestamp_ntz",
        "outcome": "string",
    },
}

# Maps a target type to the types that can be losslessly upcast to it.
_UPCASTABLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(
    df: DataFrame, schema: Columns, table_name: str, fill_absent: bool = False
) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, dropping any extra columns.

    Raises ``SchemaError`` for incompatible types, and for missing columns unless ``fill_absent`` adds them as nulls.
    """
    if fill_absent:
        missing_columns = {
            column: dtype
            for column, dtype in schema.items()
            if column not in df.columns
        }
        df = df.withColumns(
            {column: lit(None).cast(dtype) for column, dtype in missing_columns.items()}
        )
    actual_types = dict(df.dtypes)
    errors = []
    for column, dtype in schema.items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif actual_types[column] != dtype and actual_types[
            column
        ] not in _UPCASTABLE_TYPES.get(dtype, ()):
            errors.append(f"{column} is {actual_types[column]}, not {dtype}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in schema.items()
        )
    )
