"""Resample a corpus to match a target distribution of tokens across domains.

A document with ``t`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected ``r * t * p[d]``
tokens to domain ``d``. Rates are fitted by bounded least squares between these totals and the targets, with
each squared error divided by the domain's available tokens. The solution is not unique; the fit stays close
to uniform rates.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from fieldtally.llm.chunks import map_chunks, sum_over_partitions
from fieldtally.llm.documents import (
    DOC_KEY,
    broadcast_decisions_if_small,
    pack_rows_with_key,
)
from fieldtally.llm.domains import train_domain_classifier
from fieldtally.operators.joins import null_safe_join
from fieldtally.scratch import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain ``weights`` and output ``size``, as a multiple of the input token count.

    ``max_rate`` caps the expected number of copies of a document. Fitting stops when a step changes the
    rates by less than ``tolerance`` relative to their mean.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or not any(self.weights.values()):
            raise ValueError("No weight may be negative, and one must be positive.")
        if min(self.size, self.max_rate, self.tolerance) <= 0:
            raise ValueError(
                "The size, the largest rate and the tolerance must be positive."
            )


@dataclass(frozen=True)
class GradientDescentState:
    """State of accelerated projected gradient descent: the initial rate and each step's per-domain residuals.

    A document's gradient is the dot product of its posterior and the residuals (``gaps``). Any task can
    recompute a document's rate from this small history, so rates need not be materialized between steps.
    """

    first_rate: float
    max_rate: float
    gaps: Sequence[np.ndarray] = ()

    def replay(
        self, posteriors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Replay all steps and return the rates, the lookahead point for the next step, and the last update."""
        rates = lookahead = np.full(len(posteriors), self.first_rate)
        update = np.zeros(len(posteriors))
        for step, residuals in enumerate(self.gaps):
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ residuals, 0, self.max_rate)
            update = rates - lookahead
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return rates, lookahead, update


def plan_mixture(
    docs: DataFrame, examples: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``n_tokens``, ``posterior`` (a map), ``rate`` and sampled ``n_copies``.

    The domain classifier is trained on ``examples`` (``text``, ``domain``). A domain without examples cannot
    be predicted, so its weight is redistributed to the others. If no weight remains, all documents get the
    same rate. A target above ``max_rate`` times the domain's available tokens is approached as closely as possible.

    A null or empty text has no tokens and gets rate 0. ``n_copies`` is the rate stochastically rounded using
    a hash of the seed, ID and text, so it is deterministic across runs and identical for duplicate rows.
    """
    classifier = train_domain_classifier(examples, list(config.weights))
    predictions = materialize(classifier.predict(docs), "posteriors")
    with_rates = fit_sampling_rates(
        predictions, [config.weights[domain] for domain in classifier.domains], config
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(config.seed), *DOC_KEY), 11) / 2.0**53
    )
    posterior = map_from_arrays(
        lit(classifier.domains).cast("array<string>"), "posterior"
    )
    return with_rates.withColumns(
        {
            "posterior": posterior,
            "n_copies": floor(col("rate") + uniform_draw).cast("int"),
        }
    )


def resample_documents(
    docs: DataFrame, examples: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each row of ``docs`` repeated ``n_copies`` times, as computed by ``plan_mixture``."""
    copy_counts = (
        plan_mixture(docs, examples, config)
        .filter("n_copies != 1")
        .select(*DOC_KEY, "n_copies")
        .distinct()
    )
    joined = null_safe_join(
        pack_rows_with_key(docs),
        broadcast_decisions_if_small(materialize(copy_counts, "copies")),
        DOC_KEY,
        "left",
    )
    return joined.select(
        "row", explode(array_repeat(lit(0), coalesce("n_copies", lit(1))))
    ).select("row.*")


def fit_sampling_rates(
    predictions: DataFrame, weights: Sequence[float], config: MixtureConfig
) -> DataFrame:
    """Add a ``rate`` column to materialized rows with ``n_tokens`` and a ``posterior`` ordered like ``weights``.

    Each step scans these two columns once and returns a few aggregates. With residuals normalized by available
    tokens and rates weighted by token count, the curvature is at most 1, so a step size of 1 is always safe.
    """
    fit_inputs = predictions.select("n_tokens", "posterior")
    stats_shape = (1, len(weights) + 2)

    def evaluate(descent: GradientDescentState) -> tuple[float, float, np.ndarray]:
        n_tokens, squared_updates, *expected_tokens = sum_over_partitions(
            fit_inputs, partial(_compute_step_stats, descent, len(weights)), stats_shape
        )[0]
        return (
            n_tokens,
            np.sqrt(squared_updates / max(n_tokens, 1)),
            np.array(expected_tokens),
        )

    n_tokens, _, available_tokens = evaluate(GradientDescentState(1.0, config.max_rate))
    descent = GradientDescentState(
        float(min(config.size, config.max_rate)), config.max_rate
    )
    rms_update, expected_tokens = np.inf, descent.first_rate * available_tokens
    while any(weights) and rms_update > config.tolerance * descent.first_rate:
        residuals = (
            expected_tokens - config.size * n_tokens * np.array(weights) / sum(weights)
        ) / np.maximum(available_tokens, 1)
        descent = replace(descent, gaps=[*descent.gaps, residuals])
        _, rms_update, expected_tokens = evaluate(descent)

    def compute_rates(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            descent.replay(_posterior_matrix(batch, len(weights)))[0]
            * (batch["n_tokens"].to_numpy() > 0)
        ]

    return map_chunks(
        predictions, compute_rates, "rate double", predictions.columns, chunks=iter
    )


def _posterior_matrix(batch: pa.RecordBatch, n_domains: int) -> np.ndarray:
    return batch["posterior"].flatten().to_numpy().reshape(len(batch), n_domains)


def _compute_step_stats(
    descent: GradientDescentState, n_domains: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Sum token counts, the last step's token-weighted squared updates, and per-domain tokens at the lookahead point."""
    sums = np.zeros((1, n_domains + 2))
    for batch in batches:
        token_counts = batch["n_tokens"].to_numpy()
        posteriors = _posterior_matrix(batch, n_domains)
        _, lookahead, update = descent.replay(posteriors)
        sums += [
            token_counts.sum(),
            token_counts @ update**2,
            *(token_counts * lookahead) @ posteriors,
        ]
    return sums
