"""Entry points that run each operator on a directory of tables with production settings."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    sort_array,
    when,
)

from lanewise.llm.decontamination import with_leaks
from lanewise.llm.domains import train_domain_classifier
from lanewise.llm.embedding_dedup import near_duplicate_vectors
from lanewise.llm.frames import create_literal_df, read_table
from lanewise.llm.html_extraction import extract_main_text
from lanewise.llm.licenses import with_licenses
from lanewise.llm.minhash_dedup import near_duplicate_components
from lanewise.llm.mixing import fit_rates, tempered_targets
from lanewise.llm.sharding import assign_shards
from lanewise.llm.token_counts import count_tokens
from lanewise.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from lanewise.llm.url_filter import RULE_SCHEMA, apply_url_rules

SHARDS = 8

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# High-quality text is mixed by language, with smaller languages upweighted. Low-quality text is a
# separate domain, downweighted to a quarter of its size-based weight.
LOW_QUALITY = "low_quality"
MIX_EXPONENT = 0.7
MIX_EMPHASIS = {LOW_QUALITY: 0.25}


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their match locations."""
    scanned_df = with_licenses(
        read_table(spark, data_dir, "documents"), column="matches"
    )
    licenses = sort_array(array_distinct("matches.license"))
    return scanned_df.select("doc_id", licenses.alias("licenses"), "matches")


def is_holdout() -> Column:
    """Flag the deterministic 20% of documents held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents in ``data_dir``, excluding holdout labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest labelled examples."""
    scored_df = with_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        is_holdout().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.evidence",
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams at a similarity threshold of 0.8."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate vectors within each label at a cosine threshold of 0.98."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of the shuffled corpus: each document's size, checksum, shard and slot.

    ``law`` names the balancing criterion. Adding a shard requires a full reshuffle when shards are
    balanced by row count, so ``grown_shard`` is null. Null text is treated as empty.
    """
    content = coalesce("text", lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def mixing_rates(
    spark: SparkSession, data_dir: str, documents: DataFrame | None = None
) -> DataFrame:
    """Fit sampling rates that bring ``documents`` (default: the full corpus) to the target mix."""
    corpus = read_table(spark, data_dir, "documents")
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") != 0, col("lang")
    )
    quality_df = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    labels = quality_df.join(corpus.select("doc_id", "lang"), "doc_id").withColumn(
        "domain", domain
    )
    classifier = train_domain_classifier(corpus, labels)
    targets = partial(tempered_targets, exponent=MIX_EXPONENT, emphasis=MIX_EMPHASIS)
    return fit_rates(
        classifier.posteriors(corpus if documents is None else documents), targets
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items they contain."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contaminated = (size("leaks") > 0).alias("contaminated")
    return with_leaks(documents, benchmark).select("doc_id", contaminated, "leaks")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
