"""Test that estimates stay within their error bounds on inputs large enough to saturate the sketches."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from fieldtally.operators.runs import QUANTILES, compute_run_time_quantiles
from fieldtally.operators.sketches import find_frequent_ids, estimate_respondent_reach
from fieldtally.queries.tasks import RUNS, approx_run_time_quantiles
from fieldtally.sources.tables import read_table
from tests.support import make_df, run_sql


@pytest.fixture(params=["large", "awkward"])
def responses(request, spark, awkward_dir):
    if request.param == "awkward":
        return read_table(spark, awkward_dir, "responses")
    row_id = col("id")
    long_tail_id = floor(
        F.pow(lit(10_000_000), pmod(xxhash64(row_id), lit(10**9)) / 10**9)
    )
    return spark.range(400_000).select(
        date_add(lit(date(2024, 3, 5)), (row_id % 3).cast("int")).alias(
            "snapshot_date"
        ),
        when(row_id % 6 == 1, "offline").otherwise("online").alias("channel"),
        when(row_id % 7 != 0, long_tail_id.cast("string")).alias("id"),
        lit(None).cast("string").alias("id_temp"),
    )


def test_reach_estimates_approximate_exact_distinct_counts(responses):
    responses_pdf = (
        responses.select(
            "snapshot_date", "channel", coalesce("id_temp", "id").alias("who")
        )
        .toArrow()
        .to_pandas()
    )
    estimates = estimate_respondent_reach(responses).collect()
    assert len(estimates) == len(responses_pdf.groupby(["snapshot_date", "channel"]))
    for estimate in estimates:
        cumulative_pdf = responses_pdf[
            responses_pdf.snapshot_date <= estimate.snapshot_date
        ]
        channel_pdf = cumulative_pdf[cumulative_pdf.channel == estimate.channel]
        export_pdf = channel_pdf[channel_pdf.snapshot_date == estimate.snapshot_date]
        assert estimate.n_rows == len(export_pdf)
        assert estimate[3:] == pytest.approx(
            [pdf.who.nunique() for pdf in (export_pdf, channel_pdf, cumulative_pdf)],
            rel=0.03,
        )


def test_sketches_handle_export_with_only_null_ids(spark):
    responses_df = make_df(
        spark,
        "responses",
        [{"row_no": 1, "snapshot_date": date(2024, 3, 5), "channel": "online"}],
    )
    assert estimate_respondent_reach(responses_df).first()[2:] == (1, 0, 0, 0)
    assert find_frequent_ids(responses_df).isEmpty()


def test_frequent_ids_are_within_error_bounds(responses):
    frequent_pdf = find_frequent_ids(responses).toPandas()
    for (day, channel), export_pdf in (
        responses.toArrow().to_pandas().groupby(["snapshot_date", "channel"])
    ):
        exact_shares = export_pdf.id.value_counts() / len(export_pdf)
        actual_pdf = frequent_pdf[
            (frequent_pdf.snapshot_date == day) & (frequent_pdf.channel == channel)
        ].set_index("id")
        assert (
            set(exact_shares[exact_shares >= 0.005].index)
            <= set(actual_pdf.index)
            <= set(exact_shares[exact_shares >= 0.0025].index)
        )
        assert set(actual_pdf.export_rows) == {len(export_pdf)}
        assert (
            actual_pdf.est_rows / len(export_pdf) - exact_shares[actual_pdf.index]
        ).abs().max() <= 0.0005


def assert_quantiles(row, durations):
    assert row.n_runs == len(durations)
    for name, quantile in QUANTILES.items():
        low, high = np.quantile(
            durations, [quantile - 0.001, quantile + 0.001], method="inverted_cdf"
        )
        assert low <= row[name] <= high


def test_run_time_quantiles_on_small_input(spark, awkward_dir):
    sql = f"""WITH {RUNS} SELECT started_at::DATE, list(epoch(updated_at - started_at))
              FROM runs WHERE status IN (1, 3) GROUP BY 1"""
    durations_by_date = dict(run_sql(awkward_dir, sql).fetchall())
    for row in approx_run_time_quantiles(spark, awkward_dir).collect():
        assert_quantiles(row, np.round(durations_by_date.pop(row.ref_date), 6))
    assert not durations_by_date


def test_run_time_quantiles_on_large_input(spark):
    runs_df = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2024-03-10 01:00:00' AS started_at",
        "TIMESTAMP_NTZ '2024-03-10 01:00:00' + make_dt_interval(0, 0, 0, id * 7919 % 100003) AS updated_at",
        "1 AS status",
    )
    assert_quantiles(
        compute_run_time_quantiles(runs_df).first(), np.arange(200_000) * 7919 % 100003
    )
