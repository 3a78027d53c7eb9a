"""Pipeline that turns raw documents into shuffled training shards.

Removes toxic documents, near-duplicates and benchmark contamination, in that order, then resamples
to the target domain mix and assigns shards. Every stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewise.llm.decontamination import drop_contaminated
from lanewise.llm.frames import read_table
from lanewise.llm.minhash_dedup import drop_near_duplicates
from lanewise.llm.mixing import resample
from lanewise.llm.queries import SHARDS, mixing_rates, toxicity_model
from lanewise.llm.sharding import assign_shards
from lanewise.llm.toxicity import drop_toxic
from lanewise.sources.warehouse import Warehouse


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model trained on ``labels`` rates more likely clean than toxic."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at 0.8 similarity, keeping each group's first document."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample without replacement that meets each domain's target token share."""
    return resample(docs, mixing_rates(spark, sf_dir, docs))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` and ``slot`` columns that determine training order."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_targets),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run :data:`STAGES` on the documents in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under the stage name and read back for the next stage.
    Given the same ``output_dir``, an interrupted run resumes after the last completed stage.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not warehouse.table(name).exists:
            warehouse.publish(name, stage(spark, docs, sf_dir))
        docs = warehouse.read(name)
    return docs
