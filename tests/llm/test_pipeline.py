"""Tests for the corpus pipeline: reference checks on each stage's own input, and edge cases."""

from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.sources.storage import materialize
from tests.llm.support import (
    by_id,
    compute_reference_clusters,
    compute_reference_repeats,
)
from tests.support import to_multiset, create_df, collect_records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "_score",
    "fingerprint",
    "kept_text",
    "topic",
    "probability",
    "row",
    "sampled",
)


def collect_stage_results(spark, docs_df, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df)
    return results


def test_each_stage_produces_expected_output(spark, generated_export, vocabulary):
    docs_df = spark.read.parquet(f"{generated_export}/documents.parquet")
    results = collect_stage_results(spark, docs_df, generated_export)
    assert all(result_df.dtypes == docs_df.dtypes for result_df in results[:-1])
    filtered, deduplicated, trimmed, sampled, encoded = map(by_id, results)

    labels = collect_records(spark.read.parquet(f"{generated_export}/labels.parquet"))
    assert (
        sum((label["doc_id"] in filtered) != label["quality"] for label in labels) <= 2
    )
    clusters = compute_reference_clusters(
        {key: row["text"] for key, row in filtered.items()}
    )
    assert deduplicated == {key: filtered[key] for key in clusters.values()}
    reference_repeats = compute_reference_repeats(
        {key: row["text"] for key, row in deduplicated.items()}, 100
    )
    retained_texts = {
        key: data.decode(errors="ignore")
        for key, (_, data) in reference_repeats.items()
    }
    expected_texts = {
        key: (text, len(text)) for key, text in retained_texts.items() if text
    }
    assert {
        key: (row["text"], row["n_chars"]) for key, row in trimmed.items()
    } == expected_texts
    assert 0.5 < len(sampled) / len(trimmed) < 0.7 and all(
        trimmed[key] == sampled[key] for key in sampled
    )
    token_ids = vocabulary.encode(row["text"] for row in sampled.values()).to_pylist()
    assert {key: row["token_ids"] for key, row in encoded.items()} == dict(
        zip(sampled, token_ids)
    )
    assert to_multiset(corpus_pipeline.run(spark, generated_export)) == to_multiset(
        results[-1]
    )


def test_every_stage_handles_edge_case_rows_and_preserves_conflicting_columns(
    spark, data_root, documents
):
    long_text = " ".join(doc["text"] for doc in documents[:100])
    edge_cases = [
        (n, text, None, None, None)
        for n, text in enumerate([None, "", " ", long_text], 5000)
    ]
    rows = [
        *documents[100:130],
        *documents[100:105],
        *edge_cases,
        (None, "No id.", "en", "web", 6),
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, str(data_root / "sf0.001"))
        assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"
        assert {
            row[column]
            for row in collect_records(result_df)
            for column in CONFLICTING_COLUMNS
        } == {"mine"}


def test_every_stage_handles_empty_input(spark, data_root):
    results = collect_stage_results(
        spark, create_df(spark, DOCUMENTS_SCHEMA, []), str(data_root / "sf0.001")
    )
    assert all(result_df.isEmpty() for result_df in results)
