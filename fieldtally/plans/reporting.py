"""Jobs that hand results out: count tables, the HTML report and status workbooks."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, format_string, lit

from fieldtally.functions.names import safe_path_segment
from fieldtally.operators.documents import render_report, build_report_lines
from fieldtally.operators.reports import (
    with_report_position,
    filter_by_wave,
    segment_counts,
    count_statuses,
    rollup_totals,
)
from fieldtally.schemas import STATUS_SCHEMA
from fieldtally.scratch import materialize
from fieldtally.sinks.files import FileSet, write_files
from fieldtally.sinks.versioned import publish
from fieldtally.sinks.workbooks import MAX_SHEET_ROWS, write_workbooks
from fieldtally.sources.files import build_location
from fieldtally.sources.workbooks import WorkbookLayout

STATUS_LAYOUT = WorkbookLayout(STATUS_SCHEMA, missing_marks=frozenset())


class SummaryReport(NamedTuple):
    """The morning report as a ``document`` of one row, and as the ``lines`` of its tables."""

    document: DataFrame
    lines: DataFrame


def write_status_reports(wave_rows: DataFrame, folder: str) -> DataFrame:
    """Publish a wave's daily ``breakdown`` and its ``totals`` from one scan, and return the totals."""
    counts = count_statuses(wave_rows, "sample_source", "completion_date")
    breakdown = publish(
        with_report_position(counts, "sample_source"), f"{folder}/breakdown"
    )
    return publish(
        rollup_totals(breakdown, "sample_source"), f"{folder}/totals"
    ).orderBy("is_total", "sample_source")


def write_summary(
    status: DataFrame,
    survey_info: DataFrame,
    segments: DataFrame,
    folder: str,
    wave: str,
    cutoff: datetime,
    run_date: date,
) -> SummaryReport:
    """Write the morning report to ``status_report_<run date>.html``.

    Sending it is left to whatever schedules the job.
    """
    by_source = materialize(
        count_statuses(
            filter_by_wave(status, wave), "sample_source", "completion_date"
        ),
        "counts",
    )
    by_label = materialize(segment_counts(survey_info, segments, cutoff), "counts")
    document = render_report(by_source, by_label, run_date)
    target = build_location(
        status.sparkSession, folder, lit(f"status_report_{run_date}.html")
    )
    # The document names no character set; the byte order mark tells a browser that it is UTF-8.
    written = write_files(document, target, lambda row: row["body"].encode("utf-8-sig"))
    return SummaryReport(
        written.select(*document.columns), build_report_lines(by_source, by_label)
    )


def export_status_workbooks(
    status: DataFrame, folder: str, sheet_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Write the status table as workbooks per wave and source, and return their list.

    The workbooks are a ``FileSet`` in ``folder``, so a rerun replaces all of them at once.
    """
    handout = FileSet(status.sparkSession, folder)
    file_name = format_string(
        "%s/%s-%d.xlsx",
        safe_path_segment(col("wave")),
        safe_path_segment(col("sample_source")),
        "book_no",
    )
    books = write_workbooks(
        status,
        STATUS_LAYOUT,
        keys=["wave", "sample_source"],
        order=["respondent_id"],
        target=build_location(status.sparkSession, handout.new_folder, file_name),
        sheet_rows=sheet_rows,
    )
    listed = books.withColumnsRenamed({"first": "first_id", "last": "last_id"}).drop(
        "location"
    )
    return handout.commit(
        listed.withColumn("file_path", concat(lit(f"{handout.new_folder}/"), file_name))
    )
