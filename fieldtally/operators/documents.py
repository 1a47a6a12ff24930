"""Render count tables as HTML. Inputs are aggregates (one row per label and day), never respondent-level data."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    row_number,
    sort_array,
    struct,
)

from fieldtally.functions import markup
from fieldtally.functions.statuses import BUCKETS
from fieldtally.operators.reports import breakdown_order, rollup_totals

# Table widths as a percentage of the page width.
NARROW_TABLE_WIDTH = 50
WIDE_TABLE_WIDTH = 65

SUBJECT_TEMPLATE = "Survey Status Report {run_date:%Y-%m-%d}"


def render_html_tables(
    lines: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[Column],
    width: int,
) -> DataFrame:
    """Render one table of ``columns`` per key, as ``html`` and ``n_rows``. With no keys, render exactly one."""
    rows_html = _concat_ordered(
        markup.render_table_row(dict(lines.select(*columns).dtypes)), order, ""
    )
    return lines.groupBy(*keys).agg(
        markup.render_table(columns, rows_html, width).alias("html"),
        count("*").alias("n_rows"),
    )


class ReportSection(NamedTuple):
    """One table of the morning report: its ``lines``, grouped by the ``key`` column and sorted by ``order``."""

    title: str
    lines: DataFrame
    key: str
    order: list[Column]
    width: int = NARROW_TABLE_WIDTH


def build_report_sections(
    status_breakdown: DataFrame, segment_breakdown: DataFrame
) -> list[ReportSection]:
    def build_totals_section(
        title: str, breakdown: DataFrame, key: str
    ) -> ReportSection:
        return ReportSection(
            title, rollup_totals(breakdown, key), key, [col("is_total"), col(key)]
        )

    return [
        build_totals_section("Segment Total", segment_breakdown, "label"),
        build_totals_section("Status Total", status_breakdown, "sample_source"),
        ReportSection(
            "Segment Breakdown", segment_breakdown, "label", breakdown_order("label")
        ),
        ReportSection(
            "Status Breakdown",
            status_breakdown,
            "sample_source",
            breakdown_order("sample_source"),
            WIDE_TABLE_WIDTH,
        ),
    ]


def build_report_lines(
    status_breakdown: DataFrame, segment_breakdown: DataFrame
) -> DataFrame:
    """Union the data rows of the morning report's four tables, numbered within each ``section``."""
    numbered_sections = (
        lines.withColumns(
            {
                "section": lit(title),
                "position": row_number().over(Window.orderBy(*order)).cast("bigint"),
                "group_name": col(key),
            }
        )
        for title, lines, key, order, _ in build_report_sections(
            status_breakdown, segment_breakdown
        )
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered_sections
    )
    columns = [
        "section",
        "position",
        "is_total",
        "group_name",
        "completion_date",
        *BUCKETS,
    ]
    return combined.fillna({"is_total": False}).select(*columns)


def render_report(
    status_breakdown: DataFrame, segment_breakdown: DataFrame, run_date: date
) -> DataFrame:
    """Render the morning report as a single row with a dated ``subject``, the HTML ``body`` and ``n_rows``."""
    tables = {
        title: render_html_tables(
            lines, [], lines.drop("is_total").columns, order, width
        )
        for title, lines, _, order, width in build_report_sections(
            status_breakdown, segment_breakdown
        )
    }
    sections = (
        table.withColumns(
            {
                "section_no": lit(section_no),
                "html": concat(lit(f"<h3>{title}</h3>"), "html"),
            }
        )
        for section_no, (title, table) in enumerate(tables.items())
    )
    content = _concat_ordered(col("html"), [col("section_no")], "<br>")
    return reduce(DataFrame.unionByName, sections).agg(
        lit(SUBJECT_TEMPLATE.format(run_date=run_date)).alias("subject"),
        concat(lit("<html><body>"), content, lit("</body></html>")).alias("body"),
        F.sum("n_rows").alias("n_rows"),
    )


def _concat_ordered(text: Column, order: Sequence[Column], separator: str) -> Column:
    """Return an aggregate expression that concatenates a group's ``text`` values, sorted by ``order``."""
    sorted_parts = sort_array(
        collect_list(struct(struct(*order).alias("place"), text.alias("text")))
    )
    return array_join(sorted_parts["text"], separator)
