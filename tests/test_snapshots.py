"""Tests for writing snapshot tables partitioned by day and channel."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from fieldtally.queries import history
from fieldtally.sinks.snapshots import (
    count_partition_rows,
    read_snapshots,
    write_snapshots,
)
from tests.support import to_multiset, make_df

COLUMNS = {"row_no": "bigint", "day": "date", "channel": "string"}


def get_max_rows_per_task(spark, path):
    task_id = regexp_extract(col("_metadata.file_name"), r"part-(\d+)", 1)
    return (
        spark.read.parquet(path).groupBy(task_id).count().agg(F.max("count")).first()[0]
    )


def test_large_single_partition_export_is_split_across_tasks(spark, tmp_path):
    df = spark.range(1_200_000, numPartitions=1).selectExpr(
        "id", "DATE'2024-03-11' AS day", "'online' AS channel"
    )
    write_snapshots(df, str(tmp_path), "day")
    assert spark.read.parquet(str(tmp_path)).count() == 1_200_000
    assert get_max_rows_per_task(spark, str(tmp_path)) <= 750_000


def test_task_count_scales_with_row_count_without_data_loss(spark, tmp_path):
    rows = [
        (n, date(2024, 3, max(n % 10, 7)), "online" if n % 50 else "")
        for n in range(4000)
    ]
    write_snapshots(
        make_df(spark, COLUMNS, rows).coalesce(1),
        str(tmp_path),
        "day",
        rows_per_task=100,
    )
    assert to_multiset(read_snapshots(spark, str(tmp_path), COLUMNS)) == to_multiset(
        rows
    )
    assert get_max_rows_per_task(spark, str(tmp_path)) <= 200


def test_publish_dated_snapshots_scans_exports_four_times(spark, monkeypatch):
    """Expect one scan to count rows, one to find the latest exports, and one for each of the two writes."""
    rows = [
        {"row_no": n, "snapshot_date": date(2024, 3, 11 + n % 2), "channel": "online"}
        for n in range(100)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    responses_df = make_df(spark, "responses", rows)
    monkeypatch.setattr(
        history,
        "read_table",
        lambda *_: responses_df.mapInArrow(count_rows_read, responses_df.schema),
    )
    assert to_multiset(history.publish_dated_snapshots(spark, "")) == to_multiset(
        responses_df
    )
    assert rows_read.value == 4 * len(rows)


def test_writes_null_keys_duplicates_and_uncounted_partitions_and_empty_write_is_noop(
    spark, tmp_path
):
    day = date(2024, 3, 11)
    rows = [
        (1, day, "online"),
        (1, day, "online"),
        (None, day, "offline"),
        (2, None, "online"),
        (3, day, None),
    ]
    input_df = make_df(spark, COLUMNS, rows)
    for name, partition_sizes in [
        ("counted", None),
        ("uncounted", count_partition_rows(input_df.filter("row_no = 1"), "day")),
    ]:
        output_path = str(tmp_path / name)
        write_snapshots(input_df, output_path, "day", sizes=partition_sizes)
        write_snapshots(make_df(spark, COLUMNS, []), output_path, "day")
        assert to_multiset(read_snapshots(spark, output_path, COLUMNS)) == to_multiset(
            [*rows[:-1], (3, day, "")]
        )
