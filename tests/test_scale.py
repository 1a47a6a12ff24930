"""Test cluster-scale behavior: scan pruning, skew handling, broadcast size checks and executor loss."""

from threading import Event, Thread
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
)

from fieldtally.operators.joins import broadcast_if_small, null_safe_join, salted_join
from fieldtally.operators.landing import get_latest_files
from fieldtally.operators.ordered import with_row_number, with_running_aggregate
from fieldtally.queries import loads, reports, tasks
from fieldtally.scratch import get_checkpoint_dir
from fieldtally.sources.tables import read_table
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    to_multiset,
    get_query_plan,
    settings,
)

FIXED_PARTITIONS_CONF = {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one hot key and the null key each account for a third of the rows."""
    return spark.range(N_ROWS).selectExpr(
        "id AS row_no", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )


def max_partition_share(df):
    return (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, skewed, how):
    lookup_df = skewed.filter("row_no < 900").groupBy("key").count()
    with settings(spark, FIXED_PARTITIONS_CONF):
        unsalted_df = null_safe_join(skewed, lookup_df, ["key"], how)
        salted_df = salted_join(skewed, lookup_df, ["key"], how, salt="row_no")
        assert (
            max_partition_share(salted_df)
            < 0.25
            < 0.33
            < max_partition_share(unsalted_df)
        )
        assert to_multiset(salted_df) == to_multiset(unsalted_df)


def test_salted_join_handles_hot_keys_on_either_or_both_sides(spark, skewed):
    left_df = spark.range(600).selectExpr(
        "id AS line_no", "CASE WHEN id < 3 THEN -1 WHEN id > 40 THEN id END AS key"
    )
    right_df = skewed.filter("row_no < 6000")
    with settings(spark, FIXED_PARTITIONS_CONF):
        salted_df = salted_join(
            left_df, right_df, ["key"], salt="line_no", other_salt="row_no"
        )
        assert to_multiset(salted_df) == to_multiset(
            null_safe_join(left_df, right_df, ["key"])
        )
        with_partition_id_df = salted_df.withColumn("task", spark_partition_id())
        split_keys_df = (
            with_partition_id_df.groupBy("key")
            .agg(count_distinct("task").alias("n_tasks"))
            .filter("n_tasks > 4")
        )
        assert to_multiset(split_keys_df.select("key")) == to_multiset([(-1,), (None,)])


def test_aqe_splits_skewed_join_between_two_aggregations(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        result_df = (
            null_safe_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
            .groupBy("key")
            .max()
        )
        result_df.collect()
        assert "skew=true" in get_query_plan(result_df)


def test_running_aggregate_and_row_number_avoid_skew(spark, skewed):
    with settings(spark, FIXED_PARTITIONS_CONF):
        window_kwargs = {"keys": ["key"], "order": ["row_no"]}
        running_count_df = with_running_aggregate(
            skewed, "n", F.sum, lit(1), block=expr("row_no div 500"), **window_kwargs
        )
        for numbered_df in (
            running_count_df.withColumn("n", coalesce("n", lit(0)) + 1),
            with_row_number(skewed, "n", **window_kwargs),
        ):
            assert max_partition_share(numbered_df.filter("n > 0")) < 0.33
            assert (
                numbered_df.filter("n = if(key > 0, 1, row_no div 3 + 1)").count()
                == N_ROWS
            )


def test_get_latest_files_does_not_shuffle_file_contents(spark, small_dir):
    with settings(spark, FIXED_PARTITIONS_CONF):
        plan_nodes = get_query_plan(
            get_latest_files(read_table(spark, small_dir, "landing_files"))
        ).split("\n\n")
    assert not [
        node for node in plan_nodes if ") Exchange" in node and "file_bytes" in node
    ]


def test_broadcast_if_small_respects_row_limit(spark, skewed):
    with settings(spark, FIXED_PARTITIONS_CONF):
        for max_rows, strategy in [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]:
            lookup_df = broadcast_if_small(spark.range(10).toDF("key"), max_rows)
            assert strategy in get_query_plan(
                null_safe_join(skewed, lookup_df, ["key"])
            )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    totals_plan = get_query_plan(reports.status_report_totals(spark, small_dir))
    assert "EqualTo(wave,Wave 8)" in totals_plan and "respondent_id" not in totals_plan
    batch_plan = get_query_plan(loads.prepare_batch(spark, small_dir))
    assert (
        "EqualTo(snapshot_date,2024-03-12)" in batch_plan
        and "markers" not in batch_plan
    )
    assert "message" not in get_query_plan(tasks.latest_task_status(spark, small_dir))


def test_merge_avoids_python_udfs_single_partitions_and_cross_joins(spark, small_dir):
    plan = get_query_plan(loads.preview_wave_load(spark, small_dir))
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "SinglePartition", "NestedLoop", "Cartesian")
    )


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by unregistering all shuffle output up to 12 times while the test runs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output():
        for _ in range(12):
            if not stop_event.wait(0.4):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.usefixtures("losing_executors")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (loads.load_status, loads.LOAD_STATUS_SQL),
        (loads.detect_changes, loads.DETECT_CHANGES_SQL),
    ],
    ids=["salted merge", "range blocks"],
)
def test_results_are_deterministic_under_stage_retries(spark, awkward_dir, query, sql):
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_checkpoint_dir_is_required_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
