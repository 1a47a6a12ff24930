"""Tests for the daily HTML status report."""

from xml.etree import ElementTree

import pytest

from fieldtally.campaign import CURRENT_CAMPAIGN
from fieldtally.plans.reporting import write_summary
from fieldtally.queries import reports
from fieldtally.sources.tables import read_tables
from tests.support import run_sql

TOTALS_SQL_TEMPLATE = (
    "SELECT * EXCLUDE (is_total) FROM ({}) ORDER BY is_total, 1 NULLS FIRST"
)
BREAKDOWN_SQL_TEMPLATE = "SELECT * EXCLUDE (position) FROM ({}) ORDER BY position"
SECTIONS = {
    "Segment Total": (
        50,
        TOTALS_SQL_TEMPLATE.format(reports.SEGMENT_REPORT_TOTALS_SQL),
    ),
    "Status Total": (50, TOTALS_SQL_TEMPLATE.format(reports.STATUS_REPORT_TOTALS_SQL)),
    "Segment Breakdown": (
        50,
        BREAKDOWN_SQL_TEMPLATE.format(reports.SEGMENT_REPORT_BREAKDOWN_SQL),
    ),
    "Status Breakdown": (
        65,
        BREAKDOWN_SQL_TEMPLATE.format(reports.STATUS_REPORT_BREAKDOWN_SQL),
    ),
}


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_report_contains_four_tables_in_order(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    input_dfs = read_tables(spark, data_dir, "status_state", "survey_info", "segments")
    report_df, _ = write_summary(
        *input_dfs,
        str(tmp_path),
        CURRENT_CAMPAIGN.wave,
        CURRENT_CAMPAIGN.in_house_cutoff,
        CURRENT_CAMPAIGN.run_date,
    )
    ((subject, body, n_rows),) = report_df.collect()
    assert subject == "Survey Status Report 2024-03-12"
    assert (tmp_path / "status_report_2024-03-12.html").read_text("utf-8-sig") == body

    (page,) = ElementTree.fromstring(body.replace("<br>", "<br/>"))
    assert [element.tag for element in page] == (["h3", "table", "br"] * 4)[:-1]
    assert [heading.text for heading in page.iter("h3")] == list(SECTIONS)
    for table, (width, sql) in zip(page.iter("table"), SECTIONS.values()):
        expected = run_sql(data_dir, sql)
        header, *data_rows = (
            [cell.text or "" for cell in table_row] for table_row in table
        )
        assert f"width: {width}%" in table.get("style")
        assert header == [column[0] for column in expected.description]
        assert data_rows == [
            ["" if value is None else str(value) for value in row]
            for row in expected.fetchall()
        ]
    assert n_rows == len(list(page.iter("tr"))) - len(SECTIONS)
