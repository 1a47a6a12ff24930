"""Incremental respondent status updates. Exports must arrive as complete days, oldest first.

The sample frame and invitations are read on a run's first batch and reused for its remaining batches.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fieldtally.functions.statuses import COMPLETED
from fieldtally.functions.times import timestamp_ntz_literal
from fieldtally.operators.merge import daily_order
from fieldtally.operators.repair import EligibilityLookup, find_hot_ids
from fieldtally.schemas import to_ddl
from fieldtally.sinks.status_table import StatusTable
from fieldtally.sinks.versioned import VersionedTable
from fieldtally.streaming.batches import for_each_batch, is_new_batch, stored

FIRST_COMPLETION_SCHEMA = {
    "snapshot_date": "date",
    "channel": "string",
    "row_no": "bigint",
    "record": "bigint",
}


def upsert_statuses(
    responses: DataFrame,
    sample_frame: DataFrame,
    invited: DataFrame,
    table: StatusTable,
    wave: str,
    run_time: datetime,
) -> None:
    """Upsert each streamed export into the wave exactly once, regardless of how days are grouped into batches."""
    get_eligibility = cache(EligibilityLookup.of(sample_frame, invited).stored)

    def process_batch(exports: DataFrame, batch_id: int) -> None:
        if is_new_batch(table.versions(wave), batch_id):
            order = daily_order(exports).over_days(
                "snapshot_date", find_hot_ids(exports)
            )
            updates = get_eligibility().compact_batch(
                exports, keep=order.columns, hot=order.hot
            )
            table.merge(
                updates.withColumn("updated_at", timestamp_ntz_literal(run_time)),
                order,
                wave,
                batch_id=batch_id,
            )

    for_each_batch(responses, table.versions(wave).folder, process_batch)


def emit_first_completions(
    responses: DataFrame, sample_frame: DataFrame, invited: DataFrame, output_dir: str
) -> DataFrame:
    """Append each respondent's first completion to the table in ``output_dir``, and return that table.

    Each respondent is emitted at most once, and rows are never retracted.
    """
    completions_table = VersionedTable(responses.sparkSession, output_dir)
    get_eligibility = cache(EligibilityLookup.of(sample_frame, invited).stored)

    def process_batch(exports: DataFrame, batch_id: int) -> None:
        if not is_new_batch(completions_table, batch_id):
            return
        accepted = get_eligibility().screen(exports).filter(col("reason").isNull())
        first_completions = accepted.groupBy("respondent_id").agg(
            F.min(struct(*FIRST_COMPLETION_SCHEMA)).alias("first")
        )
        if completions_table.exists:
            first_completions = first_completions.join(
                completions_table.read(), "respondent_id", "left_anti"
            )
        completions_table.append(
            first_completions.select("respondent_id", "first.*"), batch_id=batch_id
        )

    for_each_batch(
        responses.filter(col("status") == COMPLETED), output_dir, process_batch
    )
    return stored(
        completions_table,
        to_ddl({"respondent_id": "string", **FIRST_COMPLETION_SCHEMA}),
    )
