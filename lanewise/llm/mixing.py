"""Resample a corpus to target domain weights when documents have soft domain memberships.

A document with ``t`` tokens sampled at rate ``r`` contributes ``t * r * posterior`` expected tokens
to a domain. Rates are fitted by accelerated projected gradient descent to minimise the squared
errors between domain totals and targets, each divided by the domain's available tokens. With that
scaling, a step size of 1 is always stable. Each step runs one aggregation that collects a single
value per domain; the rates themselves stay distributed in the DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from lanewise.functions.relational import broadcast_if_small
from lanewise.llm.frames import coalesce_checkpoint, unique_column_name
from lanewise.sources.scratch import cut_lineage

log = logging.getLogger(__name__)

Weights = Mapping[str, float]

DOCUMENTS_PER_TASK = 1_000_000
STEPS_BETWEEN_CHECKPOINTS = 8

# Documents span several domains, so the scarcest one cannot be fully used at the target weights.
USABLE_TOKEN_FRACTION = 0.95


def domain_tokens(
    memberships: DataFrame, rate_column: str | None = None
) -> dict[str, float]:
    """Return the expected token count per domain, weighted by ``rate_column`` if given."""
    sampled_tokens = col("n_tokens") * (col(rate_column) if rate_column else 1)
    exploded = memberships.select(sampled_tokens.alias("used"), explode("posterior"))
    return dict(
        exploded.groupBy("key").agg(zeroifnull(F.sum(expr("used * value")))).collect()
    )


def tempered_targets(
    supply: Mapping[str, float],
    exponent: float,
    emphasis: Mapping[str, float] | None = None,
) -> dict[str, float]:
    """Return ``supply ** exponent`` weights to upweight small domains, times any ``emphasis``."""
    factors = emphasis or {}
    return {
        name: tokens**exponent * factors.get(name, 1.0)
        for name, tokens in supply.items()
    }


def fit_rates(
    memberships: DataFrame,
    targets: Weights | Callable[[Weights], Weights],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Fit sampling rates. Return ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and ``copies``.

    ``memberships`` comes from ``DomainClassifier.posteriors``. ``targets`` holds relative weights,
    or is a function that computes them from each domain's available tokens. Omitted domains get a
    weight of 0, and domains with no tokens are skipped. ``total_tokens`` defaults to the largest
    budget that the scarcest domain allows.

    Rates are clipped to between 0 and ``max_rate``; infeasible targets get the least-squares fit.
    Fitting stops when a step changes no domain's total by more than ``tolerance`` times its
    available tokens.

    ``copies`` is the rate stochastically rounded using a hash of the id, so it is unbiased.
    Null counts and probabilities are treated as 0. Other columns are ignored.
    """
    checkpointed = cut_lineage(memberships.select("doc_id", "n_tokens", "posterior"))
    df = coalesce_checkpoint(checkpointed, DOCUMENTS_PER_TASK)
    available_tokens = {
        name: tokens for name, tokens in sorted(domain_tokens(df).items()) if tokens
    }
    if available_tokens:
        weights = targets(available_tokens) if callable(targets) else targets
        target_tokens = _compute_target_tokens(
            available_tokens, weights, total_tokens, max_rate
        )
        # Each step depends on the previous two, so a filter on the rate would grow exponentially
        # under predicate pushdown. Checkpoint the result to prevent that.
        fitted = _optimise_rates(
            df, available_tokens, target_tokens, max_rate, tolerance, max_steps
        )
        rates = cut_lineage(fitted.select(*df.columns, "rate"))
    else:
        rates = df.withColumn("rate", lit(float(min(max_rate, 1))))
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(f"mix {seed}"), "doc_id"), 11) / 2**53
    )
    return rates.select(
        *df.columns, "rate", floor(col("rate") + uniform_draw).alias("copies")
    )


def resample(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``documents`` by its id's ``copies`` count, preserving all columns."""
    key_col, copies_col, index_col = (
        unique_column_name(documents, base) for base in ("owner", "copies", "copy")
    )
    copy_counts = (
        rates.filter("copies > 0").select("doc_id", "copies").toDF(key_col, copies_col)
    )
    sampled = documents.join(
        broadcast_if_small(copy_counts), col("doc_id").eqNullSafe(col(key_col))
    )
    repeated = sampled.withColumn(index_col, explode(sequence(lit(1), copies_col)))
    return repeated.drop(key_col, copies_col, index_col)


def _compute_target_tokens(
    available_tokens: Mapping[str, float],
    targets: Mapping[str, float],
    total_tokens: float | None,
    max_rate: float,
) -> np.ndarray:
    weights = np.array([targets.get(name, 0.0) for name in available_tokens], float)
    if weights.min() < 0 or not weights.any():
        raise ValueError(
            f"the weights of {sorted(available_tokens)} must be at least 0, and one above"
        )
    weights /= weights.sum()
    if total_tokens is None:
        total_tokens = (
            USABLE_TOKEN_FRACTION
            * max_rate
            / max(weights / list(available_tokens.values()))
        )
    return total_tokens * weights


def _optimise_rates(
    df: DataFrame,
    available_tokens: Mapping[str, float],
    target_tokens: np.ndarray,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    supply = np.array(list(available_tokens.values()))
    posterior_cols = {
        f"share_{i}": zeroifnull(col("posterior")[name])
        for i, name in enumerate(available_tokens)
    }
    sum_exprs = [f"sum(n_tokens * rate * {column})" for column in posterior_cols]
    initial_rate = float(min(target_tokens.sum() / supply.sum(), max_rate))
    state = df.withColumns(
        {**posterior_cols, "rate": lit(initial_rate), "previous": lit(initial_rate)}
    )
    totals = prev_totals = initial_rate * supply
    steps_since_restart = 0
    for step in range(max_steps):
        if step % STEPS_BETWEEN_CHECKPOINTS == 0:
            state = cut_lineage(state)
        momentum = steps_since_restart / (steps_since_restart + 3)
        # Totals are linear in the rates, so the look-ahead point needs no extra pass over the data.
        residuals = (
            target_tokens - totals - momentum * (totals - prev_totals)
        ) / supply
        descent_expr = " + ".join(
            f"{column} * {residual:.12e}"
            for column, residual in zip(posterior_cols, residuals)
        )
        update_expr = f"rate + {momentum:.12e} * (rate - previous) + {descent_expr}"
        projected = expr(f"least(greatest({update_expr}, 0), {max_rate:.17e})")
        state = state.withColumns({"rate": projected, "previous": col("rate")})

        prev_totals = totals
        totals = np.array(state.selectExpr(*sum_exprs).first())
        if max(abs(totals - prev_totals) / supply) <= tolerance:
            return state
        loss_increased = (
            sum(
                ((totals - target_tokens) ** 2 - (prev_totals - target_tokens) ** 2)
                / supply
            )
            > 0
        )
        steps_since_restart = 0 if loss_increased else steps_since_restart + 1
    log.warning("The mixing rates were still moving after %d steps", max_steps)
    return state
