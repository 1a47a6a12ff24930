"""Build the merge batch from exported rows: backfill IDs, join the sample frame, screen and convert types."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from fieldtally.functions.cleaning import NO_PANEL_NUMBER, respondent_id
from fieldtally.functions.times import parse_export_time
from fieldtally.operators.joins import HotKeys, salted_join
from fieldtally.operators.ordered import sort_aggregate_by_key
from fieldtally.schemas import ONLINE, REPAIRED_SCHEMA
from fieldtally.scratch import materialize

BATCH_KEY = ("row_no", "frame_row_no", "channel")

# Rejection reasons for rows excluded from the batch.
NOT_IN_SAMPLE = "not_in_sample"
NO_ID = "no_id"
NOT_INVITED = "not_invited"

_SAMPLE_JOIN_KEYS = ["channel", "id"]


@dataclass(frozen=True)
class EligibilityLookup:
    """Screening lookups: one ``listings`` row per sampled ID and channel, one ``invitations`` row per invitee."""

    listings: DataFrame
    invitations: DataFrame

    @classmethod
    def of(cls, sample_frame: DataFrame, invited: DataFrame) -> Self:
        first_row_aggs = (
            min_by(name, "frame_row_no").alias(name)
            for name in ("frame_row_no", "sample_source", "pp_resp_id")
        )
        return cls(
            sort_aggregate_by_key(
                sample_frame,
                _SAMPLE_JOIN_KEYS,
                count("*").alias("n_listings"),
                *first_row_aggs,
            ),
            _build_invitation_lookup(invited),
        )

    def stored(self) -> Self:
        """Return a materialized copy, so a job that screens many batches computes the lookups only once."""
        return type(self)(
            materialize(self.listings, "listings"),
            materialize(self.invitations, "invitations"),
        )

    def screen(self, responses: DataFrame, hot: HotKeys | None = None) -> DataFrame:
        """Return every exported row once, with the ``reason`` repair and screening would reject it, or null.

        Also adds ``respondent_id``, the number of matching sample rows as ``n_listings``, and the
        attributes of the first match.
        """
        hot = hot or find_hot_ids(responses)
        with_sample = salted_join(
            responses, self.listings, _SAMPLE_JOIN_KEYS, "left", salt="row_no", hot=hot
        )
        reason = when(col("n_listings").isNull(), NOT_IN_SAMPLE).otherwise(
            _rejection_reason()
        )
        return _join_invitations(with_sample, self.invitations, hot).withColumn(
            "reason", reason
        )

    def compact_batch(
        self,
        responses: DataFrame,
        keep: Sequence[str] = BATCH_KEY,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Build a batch with one row per accepted response, joined to its first matching sample row.

        Applying the same response twice in a row is idempotent, so the merge does not need the other matches.
        """
        return _to_batch_schema(
            self.screen(responses, hot).filter(col("reason").isNull()), keep
        )


def find_hot_ids(responses: DataFrame) -> HotKeys:
    """Find skewed join keys: open or leaked links can put most of an export under one sample ID and respondent."""
    with_respondent_id = responses.withColumn("respondent_id", respondent_id())
    return HotKeys(with_respondent_id, _SAMPLE_JOIN_KEYS, ["respondent_id"])


def repair_exports(
    exports: DataFrame,
    sample_frame: DataFrame,
    within: Sequence[str] = ("channel",),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Backfill a null ``id_temp`` from ``id`` and join each row to the sample frame on ``within`` and ``id``.

    Unmatched rows are dropped, duplicate sample IDs fan out, and null IDs match each other.
    Lineage columns come first in the output.
    """
    backfilled = exports.withColumn("id_temp", respondent_id())
    joined = salted_join(
        backfilled,
        sample_frame,
        [*within, "id"],
        salt="row_no",
        hot=hot,
        other_salt="frame_row_no",
    )
    return joined.select(
        *(name for name in joined.columns if name not in REPAIRED_SCHEMA),
        *REPAIRED_SCHEMA,
    )


def build_merge_batch(
    repaired: DataFrame, invited: DataFrame, keep: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Screen repaired rows by their channel's rule and convert them to the merge batch schema."""
    with_invitations = _join_invitations(
        repaired, _build_invitation_lookup(invited), None, struct(*keep)
    )
    return _to_batch_schema(with_invitations.filter(_rejection_reason().isNull()), keep)


def repair_and_build_batch(
    exports: DataFrame, sample_frame: DataFrame, invited: DataFrame
) -> DataFrame:
    """Combine ``repair_exports`` and ``build_merge_batch``, screening first so rejected rows skip the sample join."""
    hot = find_hot_ids(exports)
    accepted = _join_invitations(
        exports, _build_invitation_lookup(invited), hot
    ).filter(_rejection_reason().isNull())
    return _to_batch_schema(repair_exports(accepted, sample_frame, hot=hot), BATCH_KEY)


def _build_invitation_lookup(invited: DataFrame) -> DataFrame:
    return (
        invited.select("respondent_id")
        .dropna()
        .distinct()
        .withColumn("invitation", lit(True))
    )


def _join_invitations(
    df: DataFrame,
    invitations: DataFrame,
    hot: HotKeys | None,
    salt: Column | str = "row_no",
) -> DataFrame:
    with_respondent_id = df.withColumn("respondent_id", respondent_id())
    return salted_join(
        with_respondent_id, invitations, ["respondent_id"], "left", salt=salt, hot=hot
    )


def _rejection_reason() -> Column:
    """Reject rows without an ID, and online rows without an invitation, since anyone can follow a link."""
    is_uninvited = (col("channel") == ONLINE) & col("invitation").isNull()
    return when(col("respondent_id").isNull(), NO_ID).when(is_uninvited, NOT_INVITED)


def _to_batch_schema(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return df.select(
        *keep,
        "respondent_id",
        coalesce("pp_resp_id", lit(NO_PANEL_NUMBER)).alias("pp_resp_id"),
        "sample_source",
        "status",
        "end_part_code",
        parse_export_time(col("date_text")).alias("completion_ts"),
    )
