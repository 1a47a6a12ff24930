"""Queries over the run log and prerequisites of scheduled tasks."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import gates, runs
from fieldtally.plans import monitoring
from fieldtally.scratch import new_folder
from fieldtally.sources.tables import read_table, read_tables

# SQL fragments shared by several reference queries.
RUNS = """runs AS (
    SELECT log_id, first(task_id ORDER BY event_ts, seq) AS task_id, min(event_ts) AS started_at,
           last(status ORDER BY event_ts, seq) AS status, last(message ORDER BY event_ts, seq) AS message,
           max(event_ts) AS updated_at, count(*) AS n_calls
    FROM (SELECT DISTINCT * FROM run_events) WHERE log_id IS NOT NULL GROUP BY log_id)"""

LAST_RUNS = f"""{RUNS},
last_runs AS (
    SELECT task_id, started_at::DATE AS ref_date, log_id, started_at, status, count(*) OVER w AS n_runs
    FROM runs WHERE task_id IS NOT NULL WINDOW w AS (PARTITION BY task_id, started_at::DATE)
    QUALIFY row_number() OVER (w ORDER BY started_at DESC, log_id DESC) = 1)"""

TESTED_RULES = f"""{LAST_RUNS},
days AS (SELECT DISTINCT started_at::DATE AS ref_date FROM runs),
tested AS (
    SELECT gated_task_id, rule_name, ref_date, task_id, allowed_status,
           if(log_id IS NULL, -1, status) AS seen, coalesce(list_contains(allowed_status, seen), false) AS ok
    FROM (SELECT *, unnest((SELECT list(ref_date) FROM days)) AS ref_date FROM prerequisites)
    LEFT JOIN last_runs USING (task_id, ref_date))"""

GATES = f"""{TESTED_RULES},
judged AS (
    SELECT gated_task_id AS task_id, ref_date, ok,
           task_id IS NULL OR allowed_status IS NULL
           OR len(allowed_status) > len([code FOR code IN allowed_status IF code IN (-1, 1, 2, 3)]) AS faulty
    FROM tested),
tasks AS (SELECT task_id FROM run_events WHERE task_id IS NOT NULL UNION SELECT gated_task_id FROM prerequisites),
gates AS (
    SELECT task_id, ref_date, count(faulty) AS n_rules, count(*) FILTER (faulty) AS n_invalid,
           count(*) FILTER (ok AND NOT faulty) AS n_met, n_met = n_rules AS passed
    FROM (SELECT task_id, unnest((SELECT list(ref_date) FROM days)) AS ref_date FROM tasks)
    LEFT JOIN judged USING (task_id, ref_date) GROUP BY task_id, ref_date)"""


def _build_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.aggregate_runs(read_table(spark, data_dir, "run_events"))


def run_log_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate task events into the run log and write it, quarantining events without a run ID."""
    return monitoring.write_run_log(
        read_table(spark, data_dir, "run_events"), new_folder(spark, "run-log")
    )


RUN_LOG_FOLD_SQL = f"WITH {RUNS} FROM runs"


def latest_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each task for every day on which it ran."""
    return runs.get_last_run_per_day(
        _build_run_log(spark, data_dir).dropna(subset="task_id")
    )


LATEST_TASK_STATUS_SQL = f"WITH {LAST_RUNS} FROM last_runs"


def recent_runs(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most recently started runs."""
    return runs.get_latest_runs(_build_run_log(spark, data_dir), count)


RECENT_RUNS_SQL = f"""
WITH {RUNS}
SELECT row_number() OVER (ORDER BY started_at DESC, log_id DESC)::INTEGER AS position,
       log_id, task_id, started_at, status, message
FROM runs QUALIFY position <= 10"""


def task_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run, rerun and ended-run counts and duration statistics for each task."""
    return runs.compute_run_statistics(_build_run_log(spark, data_dir))


TASK_RUN_STATISTICS_SQL = f"""
WITH {RUNS}
SELECT task_id, count(*) AS n_runs, count(DISTINCT started_at::DATE) AS n_days, n_runs - n_days AS n_reruns,
       count(took) AS n_ended, median(took) AS median_seconds, max(took) AS max_seconds
FROM (SELECT *, if(status IN (1, 3), epoch(updated_at - started_at), NULL) AS took FROM runs)
GROUP BY task_id"""


def approx_run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile run duration per day."""
    return runs.compute_run_time_quantiles(_build_run_log(spark, data_dir))


def invalid_rule_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules that have no upstream task or status list, or that allow unknown status codes."""
    return gates.find_invalid_rules(read_table(spark, data_dir, "prerequisites"))


INVALID_RULE_CODES_SQL = """
SELECT gated_task_id, rule_name, 'invalid_code' AS problem, code
FROM (SELECT *, unnest(allowed_status) AS code FROM prerequisites)
WHERE code IS NULL OR code NOT IN (-1, 1, 2, 3)
UNION SELECT gated_task_id, rule_name, 'missing_task', NULL FROM prerequisites WHERE task_id IS NULL
UNION SELECT gated_task_id, rule_name, 'missing_list', NULL FROM prerequisites WHERE allowed_status IS NULL"""


def prerequisite_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream task's status for each rule and day, and whether the rule allows it."""
    rules, events = read_tables(spark, data_dir, "prerequisites", "run_events")
    rule_results = gates.evaluate_rules(
        rules, monitoring.materialize_daily_statuses(events)
    )
    return rule_results.select(
        "gated_task_id", "rule_name", "ref_date", "task_id", "status", "ok"
    )


PREREQUISITE_STATUS_SQL = f"""
WITH {TESTED_RULES} SELECT gated_task_id, rule_name, ref_date, task_id, seen AS status, ok FROM tested"""


def prerequisite_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rules, then check whether all prerequisites were met for each task and day."""
    rules, events = read_tables(spark, data_dir, "prerequisites", "run_events")
    return monitoring.check_task_dependencies(rules, events, new_folder(spark, "gates"))


PREREQUISITE_GATE_SQL = f"WITH {GATES} FROM gates"


def gate_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive days on which a task's prerequisites were not met."""
    rules, events = read_tables(spark, data_dir, "prerequisites", "run_events")
    return gates.find_outages(
        gates.evaluate_gates(rules, monitoring.materialize_daily_statuses(events))
    )


GATE_OUTAGES_SQL = f"""
WITH {GATES}
SELECT task_id, min(ref_date) AS first_date, max(ref_date) AS last_date, count(*)::INTEGER AS n_days,
       max(ref_date) = (SELECT max(ref_date) FROM days) AS ongoing
FROM (SELECT *, ref_date - row_number() OVER (PARTITION BY task_id ORDER BY ref_date)::INTEGER AS stretch
      FROM gates WHERE NOT passed)
GROUP BY task_id, stretch"""


def gate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that had an unmet prerequisite at their start time."""
    return gates.find_rule_violations(
        *read_tables(spark, data_dir, "prerequisites", "run_events")
    )


GATE_VIOLATIONS_SQL = f"""
WITH {RUNS},
looks AS (
    SELECT r.log_id, rule_name, gated_task_id, r.started_at, p.task_id AS awaited_task_id, allowed_status,
           if(a.log_id IS NULL, -1, e.status) AS seen_status
    FROM runs r JOIN prerequisites p ON gated_task_id = r.task_id
    LEFT JOIN runs a ON a.task_id = p.task_id AND a.started_at::DATE = r.started_at::DATE
                    AND a.started_at < r.started_at
    LEFT JOIN run_events e ON e.log_id = a.log_id AND e.event_ts <= r.started_at
    WHERE p.task_id IS NOT NULL AND allowed_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.log_id, rule_name
                               ORDER BY a.started_at DESC, a.log_id DESC, e.event_ts DESC, e.seq DESC) = 1)
SELECT * EXCLUDE (allowed_status) FROM looks WHERE list_contains(allowed_status, seen_status) IS NOT TRUE"""


def task_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of task dependencies, flagging cycles."""
    return gates.dependency_closure(read_table(spark, data_dir, "prerequisites"))


TASK_DEPENDENCY_CLOSURE_SQL = """
WITH RECURSIVE chains(gated_task_id, upstream_task_id, depth) USING KEY (gated_task_id, upstream_task_id) AS (
    SELECT DISTINCT gated_task_id, task_id, 1 FROM prerequisites WHERE task_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT c.gated_task_id, p.task_id, c.depth + 1
    FROM chains c JOIN prerequisites p ON p.gated_task_id = c.upstream_task_id AND p.task_id IS NOT NULL
    ANTI JOIN recurring.chains k ON k.gated_task_id = c.gated_task_id AND k.upstream_task_id = p.task_id)
SELECT *, EXISTS (FROM chains b WHERE b.gated_task_id = c.upstream_task_id
                                  AND b.upstream_task_id = c.gated_task_id) AS in_cycle
FROM chains c"""
