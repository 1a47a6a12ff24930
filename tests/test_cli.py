"""End-to-end tests that invoke the CLI as a scheduler would."""

from datetime import datetime

import pytest

from fieldtally.cli import JOBS, main
from fieldtally.queries.tasks import PREREQUISITE_GATE_SQL
from fieldtally.sinks.versioned import read_published
from tests.books import (
    make_zip,
    make_export_workbook,
    write_file_with_mtime,
    make_sample_workbook,
)


def run_cli(job, **options):
    main(
        [
            job,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("job", [job.__name__.replace("_", "-") for job in JOBS])
def test_job_exits_when_required_arguments_are_missing(job, capsys):
    with pytest.raises(SystemExit):
        run_cli(job)
    assert "the following arguments are required" in capsys.readouterr().err


def test_daily_site_jobs_run_end_to_end(spark, small_dir, tmp_path):
    mtime = datetime(2024, 3, 12, 6)
    site_options = {"site_root": tmp_path}
    for channel in ("online", "offline"):
        export_zip = make_zip(
            {"export.xlsx": make_export_workbook((None, "a", 3, 1, None))}
        )
        write_file_with_mtime(
            tmp_path / f"downloads/north/{channel}.zip", export_zip, mtime
        )
    write_file_with_mtime(
        tmp_path / "samples/north/sample.xlsx",
        make_sample_workbook([], [["a", "Kiosk", 1, 0]]),
        mtime,
    )
    load_options = {
        **site_options,
        "data": small_dir,
        "output": tmp_path / "out",
        "wave": "Wave 9",
    }

    run_cli(
        "load",
        data=small_dir,
        output=tmp_path / "out",
        wave="Wave 9",
        run_time="2024-03-13T06:27",
    )
    run_cli("acquire", **site_options)
    run_cli("repair-sites", **site_options, run_date="2024-03-12")
    run_cli("load-sites", **load_options, run_time="2024-03-12T06:27")
    run_cli("site-morning", **load_options, run_time="2024-03-13T06:27")
    run_cli("follow-workbooks", **site_options, output=tmp_path / "out")
    feeds_json = '{"web": {"pattern": "on", "stem": "Web"}}'
    run_cli(
        "publish-feeds",
        **site_options,
        output=tmp_path / "out",
        run_date="2024-03-13",
        feeds=feeds_json,
    )
    assert list(tmp_path.glob("out/feeds/20240313/*/north/Web20240313.xlsx"))
    assert (
        read_published(spark, f"{tmp_path}/reports/totals")
        .filter("sample_source = 'Kiosk'")
        .first()
        .completed
        == 1
    )
    assert read_published(spark, f"{tmp_path}/out/site_rows/rows").count() == 2


def test_streaming_jobs_publish_output_tables(spark, small_dir, tmp_path):
    path_options = {"data": small_dir, "output": tmp_path}
    run_cli(
        "follow-exports", **path_options, wave="Wave 8", run_time="2024-03-12T06:27"
    )
    run_cli("follow-segments", **path_options, cutoff="2023-12-12")
    run_cli("follow-tasks", **path_options)
    for table in (
        "completions",
        "live/counts",
        "segment_counts",
        "live_run_log/runs",
        "overdue/watched",
    ):
        assert not read_published(spark, f"{tmp_path}/{table}").isEmpty()
