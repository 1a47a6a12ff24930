"""Evaluate dependency rules between scheduled tasks against the run log.

A rule allows ``gated_task_id`` to start if that day's last run of ``task_id`` has an ``allowed_status``.
``daily_runs`` is always the output of ``get_last_run_per_day``. Rules are evaluated on the given ``days``,
defaulting to every day on which a run started.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    hour,
    inline,
    lit,
    minute,
    row_number,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from fieldtally.functions.times import as_date
from fieldtally.operators.graphs import all_pairs_shortest_paths
from fieldtally.operators.joins import HotKeys, distinct_periods, salted_join
from fieldtally.operators.ordered import sort_aggregate_by_key, with_running_aggregate
from fieldtally.operators.runs import (
    END_STATUSES,
    NO_RUN,
    STARTED,
    get_accepted_calls,
    aggregate_runs,
)
from fieldtally.scratch import materialize

VALID_STATUSES = sorted([NO_RUN, STARTED, *END_STATUSES])

# Tie-break order for equal timestamps: a starting task sees simultaneous updates, but not simultaneous starts.
_UPDATE, _LOOK, _START = range(3)


def find_invalid_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule and ``problem``: a missing task, a missing status list or an invalid ``code``."""

    def make_error(problem: str, code: Column) -> Column:
        return struct(lit(problem).alias("problem"), code.cast("int").alias("code"))

    null_errors = array(
        when(col("task_id").isNull(), make_error("missing_task", lit(None))),
        when(col("allowed_status").isNull(), make_error("missing_list", lit(None))),
    )
    code_errors = transform(
        _invalid_codes(), lambda code: make_error("invalid_code", code)
    )
    return rules.select(
        "gated_task_id",
        "rule_name",
        inline(concat(array_compact(null_errors), code_errors)),
    )


def evaluate_rules(
    rules: DataFrame, daily_runs: DataFrame, days: Sequence[date] = ()
) -> DataFrame:
    """Return one row per rule and day, with the upstream task's ``status`` and whether it is allowed (``ok``)."""
    upstream_runs = daily_runs.dropna(subset="task_id").select(
        "task_id", "ref_date", "status", "n_runs"
    )
    daily_rules = _explode_by_day(rules, daily_runs, days)
    joined = salted_join(
        daily_rules,
        upstream_runs,
        ["task_id", "ref_date"],
        "left",
        salt="gated_task_id",
    )
    status = when(col("n_runs").isNull(), NO_RUN).otherwise(col("status"))
    return joined.select(
        *rules.columns,
        "ref_date",
        status.alias("status"),
        _is_status_allowed(status).alias("ok")
    )


def evaluate_gates(
    rules: DataFrame,
    daily_runs: DataFrame,
    tasks: DataFrame | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Return whether each gated task, and each task in ``tasks``, ``passed`` on each day.

    An invalid rule is never satisfied, and a task without rules always passes.
    """
    is_invalid = (
        col("task_id").isNull()
        | col("allowed_status").isNull()
        | (size(_invalid_codes()) > 0)
    )
    evaluated = evaluate_rules(
        rules.withColumn("faulty", is_invalid), daily_runs, days
    ).select(col("gated_task_id").alias("task_id"), "ref_date", "faulty", "ok")
    if tasks is not None:
        task_days = _explode_by_day(
            tasks.select("task_id").dropna().distinct(), daily_runs, days
        )
        evaluated = evaluated.unionByName(task_days, allowMissingColumns=True)
    rule_counts = evaluated.groupBy("task_id", "ref_date").agg(
        count("faulty").alias("n_rules"),
        count_if("faulty").alias("n_invalid"),
        count_if(col("ok") & ~col("faulty")).alias("n_met"),
    )
    return rule_counts.withColumn("passed", col("n_met") == col("n_rules"))


def find_outages(gate_results: DataFrame) -> DataFrame:
    """Return streaks of consecutive days on which a task's gate failed. Expects one row per task and day."""
    task_window = Window.partitionBy("task_id")
    failed = gate_results.withColumn(
        "final_day", F.max("ref_date").over(task_window)
    ).filter(~col("passed"))
    streak_id = unix_date("ref_date") - row_number().over(
        task_window.orderBy("ref_date")
    )
    return (
        failed.withColumn("stretch", streak_id)
        .groupBy("task_id", "stretch")
        .agg(
            F.min("ref_date").alias("first_date"),
            F.max("ref_date").alias("last_date"),
            count("*").cast("int").alias("n_days"),
            bool_or(col("ref_date") == col("final_day")).alias("ongoing"),
        )
        .drop("stretch")
    )


def find_rule_violations(rules: DataFrame, events: DataFrame) -> DataFrame:
    """Return runs that started while a rule was unsatisfied, based on the log as of their start time."""
    runs = materialize(
        aggregate_runs(events).select("log_id", "task_id", "started_at").dropna(),
        "runs",
    )
    non_null_rules = rules.dropna(subset=["task_id", "allowed_status"])
    gated_runs = runs.withColumnRenamed("task_id", "gated_task_id")
    checks = materialize(
        salted_join(
            gated_runs,
            non_null_rules,
            ["gated_task_id"],
            salt="log_id",
            other_salt="rule_name",
        ),
        "checks",
    )

    with_status = salted_join(
        checks,
        _lookup_statuses_as_of(checks, events, runs),
        ["task_id", "started_at"],
        salt="log_id",
    )
    return with_status.filter(~_is_status_allowed(col("seen_status"))).select(
        "log_id",
        "rule_name",
        "gated_task_id",
        "started_at",
        col("task_id").alias("awaited_task_id"),
        "seen_status",
    )


def dependency_closure(rules: DataFrame) -> DataFrame:
    """Return each task's transitive dependencies, with the shortest path length and a cycle flag."""
    paths = all_pairs_shortest_paths(rules.select("gated_task_id", "task_id").dropna())
    reversed_paths = paths.select(
        col("dst").alias("src"), col("src").alias("dst"), lit(True).alias("back")
    )
    return paths.join(reversed_paths, ["src", "dst"], "left").select(
        col("src").alias("gated_task_id"),
        col("dst").alias("upstream_task_id"),
        "depth",
        col("back").isNotNull().alias("in_cycle"),
    )


def _lookup_statuses_as_of(
    checks: DataFrame, events: DataFrame, runs: DataFrame
) -> DataFrame:
    """Look up the ``seen_status`` of each checked ``task_id`` as of each ``started_at``.

    Checks and calls are unioned into one timeline per task and day, and each check takes the running
    maximum of (run, call). This avoids a many-to-many join between a task that polls all day and the
    runs that depend on it.
    """
    unique_calls = (
        get_accepted_calls(events)
        .select("log_id", "event_ts", "seq", "status")
        .distinct()
    )
    calls = salted_join(
        unique_calls, runs, ["log_id"], salt="seq", hot=HotKeys(events, ["log_id"])
    )
    same_day_calls = calls.filter(
        as_date(col("event_ts")) == as_date(col("started_at"))
    ).select(
        "task_id",
        col("event_ts").alias("moment"),
        when(col("event_ts") == col("started_at"), _START)
        .otherwise(_UPDATE)
        .alias("turn"),
        struct("started_at", "log_id", "event_ts", "seq", "status").alias("call"),
    )
    lookups = checks.select(
        "task_id", col("started_at").alias("moment"), lit(_LOOK).alias("turn")
    )
    combined = same_day_calls.unionByName(lookups, allowMissingColumns=True)
    deduplicated = sort_aggregate_by_key(
        combined, ["task_id", "moment", "turn"], F.max("call").alias("call")
    )
    timeline = with_running_aggregate(
        materialize(deduplicated, "timeline").withColumn("day", as_date(col("moment"))),
        "seen",
        F.max,
        col("call"),
        keys=["task_id", "day"],
        order=["moment", "turn"],
        block=hour("moment") * 60 + minute("moment"),
    )
    seen_status = (
        when(col("seen").isNull(), NO_RUN)
        .otherwise(col("seen.status"))
        .alias("seen_status")
    )
    return timeline.filter(col("turn") == _LOOK).select(
        "task_id", col("moment").alias("started_at"), seen_status
    )


def _explode_by_day(
    df: DataFrame, daily_runs: DataFrame, days: Sequence[date]
) -> DataFrame:
    return df.withColumn(
        "ref_date",
        explode(lit(list(days)) if days else distinct_periods(daily_runs, "ref_date")),
    )


def _is_status_allowed(status: Column) -> Column:
    return coalesce(array_contains("allowed_status", status), lit(False))


def _invalid_codes() -> Column:
    return array_except(coalesce("allowed_status", array()), lit(VALID_STATUSES))
