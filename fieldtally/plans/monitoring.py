"""Monitoring jobs for scheduled tasks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fieldtally.operators.gates import evaluate_gates, find_invalid_rules
from fieldtally.operators.runs import (
    aggregate_runs,
    get_last_run_per_day,
    get_rejected_calls,
)
from fieldtally.scratch import materialize
from fieldtally.sinks.versioned import publish


def write_run_log(events: DataFrame, folder: str) -> DataFrame:
    """Publish ``run_log`` and ``refused_calls`` under ``folder``, and return the run log."""
    publish(get_rejected_calls(events), f"{folder}/refused_calls")
    return publish(aggregate_runs(events), f"{folder}/run_log")


def materialize_daily_statuses(events: DataFrame) -> DataFrame:
    """Materialize the last run per task and day, since rule evaluation reads it for both statuses and dates."""
    return materialize(get_last_run_per_day(aggregate_runs(events)), "daily-statuses")


def check_task_dependencies(
    rules: DataFrame, events: DataFrame, folder: str, days: Sequence[date] = ()
) -> DataFrame:
    """Publish ``invalid_rules`` under ``folder``, then evaluate each task's dependency gate.

    Gates are evaluated for ``days``, defaulting to every date on which at least one run started.
    """
    publish(find_invalid_rules(rules), f"{folder}/invalid_rules")
    return evaluate_gates(
        rules, materialize_daily_statuses(events), tasks=events, days=days
    )
