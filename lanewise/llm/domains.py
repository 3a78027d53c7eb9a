"""Probabilistic domain classification of documents, using naive Bayes on the DataFrame API."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    broadcast,
    col,
    count,
    element_at,
    exp,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    log1p,
    map_from_arrays,
    pmod,
    split,
    sqrt,
    when,
    zeroifnull,
)

from lanewise.llm.frames import coalesce_checkpoint, sample_labels
from lanewise.sources.scratch import cut_lineage

# The model has one weight per word bucket and domain, so these two limits bound the broadcast size.
WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64

# Total pseudo-count added to each domain, distributed by overall word frequency in the examples.
SMOOTHING_WORDS = 10_000
INVERSE_TEMPERATURES = tuple(2.0**power for power in range(-4, 4))
UNKNOWN_DOMAIN = "unknown"
EXAMPLES_PER_TASK = 5_000


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with a log-likelihood ``evidence_<n>`` per domain and word ``bucket``.

    Naive Bayes is overconfident on long texts, so the summed ``weights`` are divided by the square
    root of the token count and multiplied by ``sharpness``, the inverse temperature.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame
    sharpness: float = 1.0

    def posteriors(self, documents: DataFrame) -> DataFrame:
        """Return ``n_tokens`` (word count) and a ``posterior`` probability map for each ``doc_id``.

        The map is keyed by domain. Null or blank text gets zero tokens and the priors. Rows with
        the same id, including null, are treated as one document. Other columns are ignored.
        """
        probabilities = array(*map(exp, self._log_posteriors(self.sharpness)))
        posterior = map_from_arrays(array(*map(lit, self.domains)), probabilities)
        return self._evidence(documents).select(
            "doc_id", "n_tokens", posterior.alias("posterior")
        )

    def calibrated(self, validation_df: DataFrame) -> DomainClassifier:
        """Return a copy whose ``sharpness`` maximises the likelihood of the validation labels."""
        index = array_position(array(*map(lit, self.domains)), col("domain")).cast(
            "int"
        )
        score = F.sum(element_at(array(*self._log_posteriors(col("sharpness"))), index))
        grid_df = self._evidence(validation_df, "domain").withColumn(
            "sharpness", explode(array(*map(lit, INVERSE_TEMPERATURES)))
        )
        scores = dict(grid_df.groupBy("sharpness").agg(score).collect())
        return replace(
            self, sharpness=max(sorted(scores), key=scores.get, default=self.sharpness)
        )

    def _evidence(self, documents: DataFrame, *passthrough_cols: str) -> DataFrame:
        evidence_cols = self.weights.drop("bucket").columns
        return (
            _explode_word_buckets(documents, "doc_id", *passthrough_cols)
            .join(broadcast(self.weights), "bucket", "left")
            .groupBy("doc_id", *passthrough_cols)
            .agg(
                count("bucket").alias("n_tokens"),
                *[zeroifnull(F.sum(name)).alias(name) for name in evidence_cols],
            )
        )

    def _log_posteriors(self, inverse_temperature: Column | float) -> list[Column]:
        scale = inverse_temperature / sqrt(greatest("n_tokens", lit(1)))
        logits = [
            prior + scale * col(f"evidence_{n}")
            for n, prior in enumerate(self.log_priors)
        ]
        log_normaliser = aggregate(array(*logits), lit(-math.inf), _log_add_exp)
        return [logit - log_normaliser for logit in logits]


def train_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DomainClassifier:
    """Train on the full text of at most ``max_examples`` documents in ``labels`` (doc_id, domain).

    The inverse temperature is tuned on a 20% holdout, using a model trained on the other 80%. With
    no training examples, every document is assigned to :data:`UNKNOWN_DOMAIN`.
    """
    sample_df = broadcast(sample_labels(labels, "domain", max_examples))
    labelled_df = documents.select("doc_id", "text").join(sample_df, "doc_id")
    held_out = pmod(F.hash("doc_id"), lit(5)) == 0
    split_df = labelled_df.withColumns(
        {"domain": col("domain").cast("string"), "held_out": held_out}
    )
    examples_df = coalesce_checkpoint(cut_lineage(split_df), EXAMPLES_PER_TASK)
    class_counts = dict(examples_df.groupBy("domain").count().collect()) or {
        UNKNOWN_DOMAIN: 1
    }
    if len(class_counts) > MAX_DOMAINS:
        raise ValueError(
            f"the labels name {len(class_counts)} domains; at most {MAX_DOMAINS} are possible"
        )
    domains = sorted(class_counts)
    log_priors = [
        math.log(class_counts[domain] / sum(class_counts.values()))
        for domain in domains
    ]

    words_df = _explode_word_buckets(examples_df, "domain", "held_out").dropna()
    aggregated_df = words_df.groupBy("bucket", "domain", "held_out").count()
    counts_df = coalesce_checkpoint(cut_lineage(aggregated_df), WORD_BUCKETS)
    model = DomainClassifier(
        domains, log_priors, _weights(counts_df.filter("NOT held_out"), domains)
    )
    return replace(
        model.calibrated(examples_df.filter("held_out")),
        weights=_weights(counts_df, domains),
    )


def _explode_word_buckets(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per word, and at least one per text. Null or empty words get a null bucket."""
    words_df = documents.select(
        *passthrough_cols, explode_outer(split("text", r"\s+")).alias("word")
    )
    bucket = when(col("word") != "", pmod(F.hash("word"), lit(WORD_BUCKETS)))
    return words_df.select(*passthrough_cols, bucket.alias("bucket"))


def _weights(counts_df: DataFrame, domains: Sequence[str]) -> DataFrame:
    totals = dict(counts_df.groupBy("domain").sum("count").collect())
    pseudo_count = F.sum("count") * (SMOOTHING_WORDS / max(sum(totals.values()), 1))

    def log_likelihood(domain: str) -> Column:
        observed_count = F.sum(when(col("domain") == domain, col("count")).otherwise(0))
        return log(
            (observed_count + pseudo_count) / (totals.get(domain, 0) + SMOOTHING_WORDS)
        )

    columns = [
        log_likelihood(domain).alias(f"evidence_{n}")
        for n, domain in enumerate(domains)
    ]
    return counts_df.groupBy("bucket").agg(*columns)


def _log_add_exp(left: Column, right: Column) -> Column:
    return greatest(left, right) + log1p(exp(-F.abs(left - right)))
