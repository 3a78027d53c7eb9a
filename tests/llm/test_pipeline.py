"""Test the queries on generated tables and the pipeline on documents with injected defects."""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lanewise import Warehouse
from lanewise.llm import queries
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, prose
from tests.sessions import stopped_before_commit


def table(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def read_texts_by_id(data_dir: str, name: str) -> dict[int, str]:
    arrow_table = table(data_dir, name)
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def test_predicts_toxicity_on_held_out_documents(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    predictions = dict(
        rows(
            queries.toxicity_scores(spark, str(data_dir)).where("held_out"),
            "doc_id",
            "predicted",
        )
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in predictions)
    labels = [
        row
        for row in table(data_dir, "labels").to_pylist()
        if row["doc_id"] in predictions
    ]
    clean_preds, toxic_preds = (
        [predictions[row["doc_id"]] for row in labels if row["toxic"] == label]
        for label in (0, 1)
    )
    assert sum(toxic_preds) > 0.85 * len(toxic_preds) and sum(clean_preds) < 0.01 * len(
        clean_preds
    )


def test_leak_and_license_scans_match_substring_search(spark, sample_dir):
    texts = read_texts_by_id(sample_dir, "documents")
    items = read_texts_by_id(sample_dir, "benchmark")
    leaks = dict(
        rows(queries.benchmark_leaks(spark, sample_dir), "doc_id", "leaks.item_id")
    )
    assert leaks == {
        doc_id: [n for n, item in items.items() if item in text]
        for doc_id, text in texts.items()
    }
    markers = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU",
        "MIT": "MIT L",
        "Proprietary": "All rights",
    }
    licenses = dict(rows(queries.license_scan(spark, sample_dir), "doc_id", "licenses"))
    assert licenses == {
        doc_id: [name for name, marker in markers.items() if marker in text]
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "query", [queries.document_shards, queries.mixing_rates, queries.url_verdicts]
)
def test_native_queries_run_no_python_on_executors(
    spark, sample_dir, query, monkeypatch
):
    df_class, captured_dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    captured_dfs.append(query(spark, sample_dir))
    for df in captured_dfs:
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )


def test_each_stage_drops_expected_rows_and_interrupted_run_resumes(spark, tmp_path):
    rng = random.Random(18)
    item, passage = prose(rng, 30), prose(rng, 60)
    clean = [prose(rng, 100) + passage * (n % 3 == 0) for n in range(200)]
    # "zorgwit" is an insult made up for the test.
    toxic = [prose(rng, 100) + ["zorgwit"] * 3 for _ in range(40)]
    duplicates = [apply_random_edits(rng, clean[n], n % 2) for n in range(20)]
    contaminated = [prose(rng, 80) + apply_random_edits(rng, item, n) for n in range(6)]
    texts = [
        " ".join(words) for words in clean + toxic + duplicates + contaminated
    ] + EDGE_CASE_TEXTS
    ids = list(range(len(texts)))
    labeled_ids = range(0, 240, 2)
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [("en", "fr", None)[n % 3] for n in ids],
            "rate": ids,
        },
        "labels": {
            "doc_id": labeled_ids,
            "quality": [1] * 120,
            "toxic": [int(n >= 200) for n in labeled_ids],
        },
        "benchmark": {"item_id": [0], "text": [" ".join(item)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    output_dir = str(tmp_path / "out")
    with stopped_before_commit("decontamination"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    result_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    outputs = {
        name: Warehouse(spark, output_dir).table(name)
        for name, _ in corpus_pipeline.STAGES
    }
    output_ids = {
        name: sorted(row[0] for row in rows(output.read()))
        for name, output in outputs.items()
    }
    assert all(output.version == 1 for output in outputs.values())
    assert output_ids["toxicity"] == ids[:200] + ids[240:]
    assert output_ids["near_duplicates"] == ids[:200] + ids[260:]
    assert output_ids["decontamination"] == ids[:200] + ids[266:]
    assert (
        set(output_ids["mixing"]) < set(output_ids["decontamination"])
        and len(output_ids["mixing"]) > 100
    )
    assert (
        output_ids["sharding"]
        == output_ids["mixing"]
        == sorted(set(output_ids["mixing"]))
    )
    assert result_df.columns == [*tables["documents"], "shard", "slot"]
    assert all(
        text == texts[doc_id] for doc_id, text in rows(result_df, "doc_id", "text")
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            table(sample_dir, name).slice(0, 0), tmp_path / f"{name}.parquet"
        )
    assert not rows(corpus_pipeline.run(spark, str(tmp_path)))
