"""Test the side effects of the load jobs: commits, snapshots, archives and crash recovery."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from fieldtally.campaign import CURRENT_CAMPAIGN
from fieldtally.operators.exports import MissingExportError, get_latest_exports
from fieldtally.plans import loading
from fieldtally.queries import loads
from fieldtally.schemas import CHANNELS, TABLE_SCHEMAS, SchemaError, conform_to_schema
from fieldtally.sinks import versioned
from fieldtally.sinks.versioned import VersionedTable, read_published
from fieldtally.sources.tables import read_tables
from fieldtally.storage import HadoopPath
from tests.support import SimulatedCrash, to_multiset, make_df, stop, write_tables

WAVE = CURRENT_CAMPAIGN.wave
RUN_TIME = CURRENT_CAMPAIGN.run_time


@pytest.fixture
def inputs(spark, awkward_dir):
    return read_tables(spark, awkward_dir, *loading.EXPORT_TABLES)


def test_conform_to_schema_validates_casts_and_fills_columns(spark):
    df = spark.sql(
        "SELECT 'x' AS extra, 1 AS gated_task_id, 2 AS rule_name, array(1) AS allowed_status"
    )
    with pytest.raises(
        SchemaError, match="rules: rule_name is int, not string; task_id is missing"
    ):
        conform_to_schema(df, TABLE_SCHEMAS["prerequisites"], "rules")
    assert conform_to_schema(df, {"gated_task_id": "bigint"}, "rules").dtypes == [
        ("gated_task_id", "bigint")
    ]
    filled_df = conform_to_schema(
        df, {"task_id": "bigint", "extra": "string"}, "rules", fill_absent=True
    )
    assert (filled_df.dtypes[0], filled_df.collect()) == (
        ("task_id", "bigint"),
        [(None, "x")],
    )


def test_get_latest_exports_handles_many_channels(spark):
    rows = [
        {
            "row_no": 2 * i + day,
            "channel": f"c{i}",
            "snapshot_date": date(2024, 1 + i % 9, day),
        }
        for i in range(80)
        for day in (1, 2)
    ]
    responses_df = make_df(spark, "responses", rows)
    assert to_multiset(
        get_latest_exports(responses_df, ["c79"]).select("row_no")
    ) == to_multiset((n,) for n in range(2, 161, 2))
    with pytest.raises(MissingExportError, match="No export for: online, offline"):
        get_latest_exports(responses_df, CHANNELS)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).filter(assert_true(col("id") < 7).isNull()))
    assert read_published(spark, str(tmp_path)).count() == 3
    table.append(table.read())
    assert (table.read().count(), table.read(1).count()) == (6, 3)


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert read_published(spark, str(tmp_path)).count() == 1


def test_repair_rerun_overwrites_only_its_own_date(spark, inputs, tmp_path):
    exports_df = get_latest_exports(inputs[0])
    sample_frame_df = inputs[1]
    output_dir = str(tmp_path)
    yesterday = date(2024, 3, 11)
    today = date(2024, 3, 12)
    for day, run_label in [(yesterday, "first"), (today, "first"), (today, "second")]:
        loading.publish_repaired(
            exports_df.withColumn("uuid", lit(run_label)),
            sample_frame_df,
            output_dir,
            day,
        )
    yesterday_rows, today_rows = (
        to_multiset(loading.read_repaired(spark, output_dir, day).select("uuid"))
        for day in (yesterday, today)
    )
    assert (list(yesterday_rows), list(today_rows)) == ([("first",)], [("second",)])
    assert yesterday_rows.total() == today_rows.total()


def crash_on_commit(dir_name, original_create=HadoopPath.create):
    """Return a ``HadoopPath.create`` stub that crashes between data write and commit for tables in ``dir_name``."""
    return lambda commits_dir, *args: (
        stop()
        if f"/{dir_name}/" in commits_dir.location
        else original_create(commits_dir, *args)
    )


def test_appends_trigger_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "PARTS_PER_TIER", 2)
    table = VersionedTable(spark, str(tmp_path), partition_by=["odd"])
    part_counts = []
    for i in range(7):
        table.append(
            spark.range(i, i + 1, numPartitions=1).selectExpr("id % 2 AS odd", "id")
        )
        part_counts.append(len(table.version.parts))
    assert part_counts == [1, 1, 2, 1, 2, 2, 3]
    assert to_multiset(read_published(spark, str(tmp_path))) == to_multiset(
        (i % 2, i) for i in range(7)
    )


def make_completion(row_no, day, channel, link_id):
    return {
        "row_no": row_no,
        "snapshot_date": date(2024, 3, day),
        "channel": channel,
        "id": link_id,
        "status": 3,
    }


TWO_COMPLETIONS = {
    "responses": [
        make_completion(1, 12, "online", "a"),
        make_completion(2, 11, "offline", "d"),
    ],
    "sample_frame": [
        (1, "online", "a", "Web", 1, 0),
        (2, "offline", "d", "Street", 2, 0),
    ],
    "invited": [("a",)],
    "status_state": [],
}


def crash_and_resume_pipeline(spark, tmp_path, failing_step, changed_tables):
    """Crash the daily pipeline at ``failing_step``, then resume it with ``changed_tables`` replacing those inputs."""
    original_dir = write_tables(tmp_path / "before", TWO_COMPLETIONS)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loading, failing_step, stop)
        loading.run_daily_pipeline(spark, original_dir, str(tmp_path), WAVE, RUN_TIME)
    changed_dir = write_tables(tmp_path / "after", TWO_COMPLETIONS | changed_tables)
    return loading.run_daily_pipeline(spark, changed_dir, str(tmp_path), WAVE, RUN_TIME)


def test_resumed_run_archives_loaded_rows_and_ignores_new_arrivals(spark, tmp_path):
    landed_rows = [
        *TWO_COMPLETIONS["responses"],
        make_completion(3, 13, "online", "a"),
        make_completion(4, 12, "offline", "d"),
    ]
    crash_and_resume_pipeline(
        spark, tmp_path, "archive_rows", {"responses": landed_rows}
    )
    archived_df = loading.get_archive_table(
        spark, f"{tmp_path}/archive", WAVE, RUN_TIME
    ).read()
    assert to_multiset(archived_df.select("row_no")) == to_multiset([(1,), (2,)])
    assert to_multiset(
        read_published(spark, f"{tmp_path}/reports/late_exports")
    ) == to_multiset([("offline", date(2024, 3, 11))])


def test_export_redelivered_before_restart_does_not_change_archive(spark, tmp_path):
    redelivered_rows = [
        make_completion(3, 12, "online", "b"),
        make_completion(4, 12, "online", "c"),
    ]
    crash_and_resume_pipeline(
        spark, tmp_path, "archive_rows", {"responses": redelivered_rows}
    )
    archived_df = loading.get_archive_table(
        spark, f"{tmp_path}/archive", WAVE, RUN_TIME
    ).read()
    assert to_multiset(archived_df.select("row_no", "id")) == to_multiset(
        [(1, "a"), (2, "d")]
    )


def test_channel_emptied_before_restart_is_dropped(spark, tmp_path):
    totals_df = crash_and_resume_pipeline(
        spark, tmp_path, "commit_loads", {"responses": TWO_COMPLETIONS["responses"][:1]}
    )
    assert totals_df.filter("is_total").first()["completed"] == 1
    snapshot_df = loading.read_repaired(spark, f"{tmp_path}/repaired", RUN_TIME.date())
    assert to_multiset(snapshot_df.select("channel")) == to_multiset([("online",)])
    assert to_multiset(
        read_published(spark, f"{tmp_path}/reports/late_exports")
    ) == to_multiset([("offline", None)])
