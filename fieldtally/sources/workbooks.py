"""Read typed rows from many workbooks in parallel.

Workbooks are not splittable, so the unit of work is the file. An unusable file never fails the job: it
produces no rows and a verdict with the reason. A number that overflows its column's type becomes null
and is reported in ``detail``, while the verdict remains "ok".
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from typing import Any, NamedTuple
from xml.etree.ElementTree import ParseError

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from fieldtally.schemas import EXPORT_SCHEMA, REPAIRED_SCHEMA, SAMPLE_SCHEMA, Columns
from fieldtally.scratch import materialize
from fieldtally.sizing import repartition_by_keys
from fieldtally.sources.archives import ZIP_ERRORS, UnusableFileError, read_first_member
from fieldtally.sources.files import (
    FileRecord,
    get_content_column,
    content_of,
    flat_map,
)
from fieldtally.sources.xlsx import EXCEL_EPOCH, Cell, SerialDate, Workbook

OK = "ok"

# Maps column names to export and sample workbook headers, where the two differ.
PLATFORM_HEADERS = {
    "date_text": "date",
    "id": "ID",
    "end_part_code": "EndPartCode",
    "sample_source": "SampleSource",
    "pp_resp_id": "PPRespID",
    "is_test": "IsTest",
}

# Cell values that are read as null.
NULL_MARKERS = frozenset({"", "NA", "N/A", "NULL"})

_NUMERIC_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
_CORRUPT_FILE_ERRORS = (*ZIP_ERRORS, ParseError, LookupError, ArithmeticError)
_VERDICT_SCHEMA = {
    "verdict": "string",
    "detail": "string",
    "missing_columns": "string",
    "extra_columns": "string",
    "n_rows": "bigint",
}


@dataclass(frozen=True)
class WorkbookLayout:
    """Columns to read, matched by their header in row 1, from ``sheets`` (default: the first sheet).

    With ``fill_absent``, a sheet needs only one of the columns. Missing columns are filled with null, and their
    headers are listed in each row's ``filled_columns``.
    """

    columns: Columns
    headers: Mapping[str, str] = field(default_factory=dict)
    sheets: tuple[str, ...] = ()
    missing_marks: frozenset[str] = NULL_MARKERS
    fill_absent: bool = False

    @property
    def header_row(self) -> list[str]:
        return [self.headers.get(name, name) for name in self.columns]


EXPORT_LAYOUT = WorkbookLayout(EXPORT_SCHEMA, PLATFORM_HEADERS)
REPAIRED_LAYOUT = WorkbookLayout(REPAIRED_SCHEMA, PLATFORM_HEADERS)
SAMPLE_LAYOUT = WorkbookLayout(
    SAMPLE_SCHEMA, PLATFORM_HEADERS, sheets=("Online", "Offline")
)


class ScanResult(NamedTuple):
    """Data ``rows`` from all usable files, and one validation result per file in ``verdicts``."""

    rows: DataFrame
    verdicts: DataFrame

    @property
    def unusable(self) -> DataFrame:
        return self.verdicts.filter(col("verdict") != OK)

    @property
    def flawed(self) -> DataFrame:
        """Verdicts for unusable files and for usable files in which an out-of-range number was set to null."""
        return self.verdicts.filter((col("verdict") != OK) | col("detail").isNotNull())


def scan_workbooks(
    files_df: DataFrame,
    layout: WorkbookLayout,
    id_cols: Sequence[str],
    zipped: bool = False,
) -> ScanResult:
    """Parse each workbook in a file table once. ``id_cols`` are the columns that identify a file.

    Rows contain ``id_cols``, ``sheet``, ``row_no`` (the row number in the sheet) and the layout's columns. With
    ``zipped``, each file is an archive whose first member, named in ``member``, is the workbook.
    """
    row_schema = {
        "member": "string",
        "sheet": "string",
        "row_no": "bigint",
        **layout.columns,
    }
    if layout.fill_absent:
        row_schema["filled_columns"] = "string"
    null_row = (None,) * len(row_schema)
    null_verdict = (None,) * len(_VERDICT_SCHEMA)

    def parse_file(file: FileRecord) -> Iterator[tuple]:
        verdict, rows = _read_file(content_of(file), layout, zipped)
        yield null_row + verdict
        yield from (row + null_verdict for row in rows)

    parsed_df = flat_map(
        _repartition_files(files_df, id_cols),
        parse_file,
        {**row_schema, **_VERDICT_SCHEMA},
        id_cols,
    )
    parsed_df = materialize(parsed_df, "workbooks")
    rows_df = parsed_df.filter(col("verdict").isNull()).select(*id_cols, *row_schema)
    verdicts_df = parsed_df.filter(col("verdict").isNotNull()).select(
        *id_cols, *_VERDICT_SCHEMA
    )
    return ScanResult(rows_df if zipped else rows_df.drop("member"), verdicts_df)


def scan_samples(files_df: DataFrame) -> ScanResult:
    """Read the sites' sample workbooks into one sample frame, using the sheet name as the channel."""
    scan = scan_workbooks(files_df, SAMPLE_LAYOUT, ["folder"])
    position_cols = [
        "folder",
        lower("sheet").alias("channel"),
        col("row_no").alias("frame_row_no"),
    ]
    return scan._replace(rows=scan.rows.select(*position_cols, *SAMPLE_SCHEMA))


def validate_workbooks(
    files_df: DataFrame, layout: WorkbookLayout, id_cols: Sequence[str]
) -> DataFrame:
    """Return only the verdict for each workbook; data rows are discarded inside the task."""
    return flat_map(
        _repartition_files(files_df, id_cols),
        lambda file: [_read_file(content_of(file), layout)[0]],
        _VERDICT_SCHEMA,
        id_cols,
    )


def _repartition_files(files_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    return repartition_by_keys(
        files_df.select(*id_cols, get_content_column(files_df)), *id_cols
    )


@dataclass
class _ValidationFindings:
    rows: list[tuple] = field(default_factory=list)
    absent_sheets: list[str] = field(default_factory=list)
    missing: set[str] = field(default_factory=set)
    extra: set[str] = field(default_factory=set)
    bad_cell: str | None = None
    lost_cell: str | None = None

    def verdict(self) -> tuple:
        missing = ",".join(sorted(self.missing))
        extra = ",".join(sorted(self.extra))
        errors = {
            "missing_sheet": ",".join(self.absent_sheets),
            "missing_column": missing,
            "bad_number": self.bad_cell,
        }
        most_severe = next(
            (error for error in errors.items() if error[1]), (OK, self.lost_cell)
        )
        return *most_severe, missing, extra, len(self.rows)


def _read_file(
    content: bytes, layout: WorkbookLayout, zipped: bool = False
) -> tuple[tuple, list[tuple]]:
    """Return a file's verdict and its rows, or no rows if the file is unusable."""
    findings = _ValidationFindings()
    try:
        member, content = read_first_member(content) if zipped else (None, content)
        workbook = Workbook(content)
        for sheet in layout.sheets or [list(workbook.sheets)[0]]:
            if sheet in workbook.sheets:
                _read_sheet(workbook.rows(sheet), layout, (member, sheet), findings)
            else:
                findings.absent_sheets.append(sheet)
    except UnusableFileError as error:
        return (error.verdict, error.detail, None, None, None), []
    except _CORRUPT_FILE_ERRORS as error:
        return ("unreadable", str(error), None, None, None), []
    verdict = findings.verdict()
    return verdict, findings.rows if verdict[0] == OK else []


def _read_sheet(
    rows: Iterator[tuple[int, dict[int, Cell]]],
    layout: WorkbookLayout,
    source_fields: tuple,
    findings: _ValidationFindings,
) -> None:
    header: dict[str, int] = {}
    column_specs: list[tuple[str, int | None, Callable[[Cell], Any]]] = []
    data_end, filled_columns = len(findings.rows), []
    for row_no, cells in rows:
        if row_no == 1:
            # Iterate right to left so that duplicate headers resolve to the leftmost column.
            header = {
                _to_text(title): column
                for column, title in reversed(cells.items())
                if title != ""
            }
            header_types = zip(layout.header_row, layout.columns.values())
            column_specs = [
                (title, header.get(title), _CONVERTERS[dtype])
                for title, dtype in header_types
            ]
            filled_columns = (
                [",".join(title for title, column, _ in column_specs if column is None)]
                if layout.fill_absent
                else []
            )
            continue
        values = []
        for title, column, convert in column_specs:
            cell = cells.get(column)
            try:
                values.append(
                    None
                    if cell is None or cell in layout.missing_marks
                    else convert(cell)
                )
            except ArithmeticError:
                findings.lost_cell = (
                    findings.lost_cell
                    or f"row {row_no}, {title}: {cell!r} is out of range"
                )
                values.append(None)
            except ValueError:
                findings.bad_cell = (
                    findings.bad_cell or f"row {row_no}, {title}: {cell!r}"
                )
        findings.rows.append((*source_fields, row_no, *values, *filled_columns))
        if cells:
            data_end = len(findings.rows)
    # Drop trailing rows that have formatting but no values.
    del findings.rows[data_end:]
    if not layout.fill_absent or header.keys().isdisjoint(layout.header_row):
        findings.missing |= set(layout.header_row) - header.keys()
    findings.extra |= header.keys() - set(layout.header_row)


def _to_text(cell: Cell) -> str:
    if isinstance(cell, SerialDate):
        timestamp = EXCEL_EPOCH + timedelta(days=cell, seconds=30, milliseconds=1)
        return f"{timestamp:%m/%d/%Y %H:%M}"
    return str(int(cell) if isinstance(cell, float) and cell.is_integer() else cell)


def _to_integer(cell: Cell, limit: int) -> int:
    if isinstance(cell, str) and not _NUMERIC_PATTERN.fullmatch(cell):
        raise ValueError(cell)
    number = Decimal(cell) if isinstance(cell, str) else cell
    if not -limit <= number < limit:
        raise OverflowError(cell)
    return int(number)


def _to_datetime(cell: Cell) -> datetime:
    return (
        datetime.fromisoformat(cell)
        if isinstance(cell, str)
        else EXCEL_EPOCH + timedelta(days=cell)
    )


_CONVERTERS: Mapping[str, Callable[[Cell], Any]] = {
    "string": _to_text,
    "int": partial(_to_integer, limit=2**31),
    "bigint": partial(_to_integer, limit=2**63),
    "timestamp_ntz": _to_datetime,
    "date": lambda cell: _to_datetime(cell).date(),
}
