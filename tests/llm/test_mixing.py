"""Tests for raking and sampling against a NumPy reference implementation."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import queries, recipe
from tallyhouse.llm.mixing import (
    calibrate_mixture,
    count_words,
    rake,
    with_keyword_topic,
)
from tests.llm.support import DOCS_SCHEMA
from tests.support import to_multiset, create_df, collect_records

PROFILES_SCHEMA = "doc_id long, source string, lang string, n_tokens long"
CELLS_SCHEMA = "a int, b int, tokens double"
SKEWED_CELLS = [(0, 0, 900.0), (0, 1, 300.0), (1, 0, 400.0), (1, 1, 200.0)]


def sum_tokens_by(
    rows: list[dict], column: str, weight_col: str | None = None
) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[column]] += (row["n_tokens"] or 0) * (
            row[weight_col] if weight_col else 1
        )
    return totals


def test_all_marginals_match_targets_without_python_udfs(
    spark, generated_export, documents
):
    mixture_df = queries.source_mixture(spark, generated_export)
    assert "Python" not in mixture_df._jdf.queryExecution().executedPlan().toString()
    rows = collect_records(mixture_df)
    assert len(rows) == len(documents)
    for column, exponent in recipe.MIXTURE_TARGETS.items():
        sizes = sum_tokens_by(rows, column)
        scale = (
            recipe.TOKEN_SHARE
            * sizes.total()
            / sum(size**exponent for size in sizes.values())
        )
        expected = {name: size**exponent * scale for name, size in sizes.items()}
        assert len(expected) > 2
        assert sum_tokens_by(rows, column, "probability") == pytest.approx(
            expected, rel=0.01
        )


@pytest.mark.parametrize("max_cells_per_task", [1000, 1])
def test_raking_matches_numpy_reference(spark, max_cells_per_task):
    tokens = np.array([[900.0, 300], [200, 400], [100, 100]])
    reference = tokens.copy()
    for _ in range(100):
        reference *= (np.array([0.5, 0.3, 0.2]) * 400 / reference.sum(axis=1))[:, None]
        reference *= np.array([0.5, 0.5]) * 400 / reference.sum(axis=0)
    rows = [(a, b, tokens[a, b]) for a, b in product(range(3), range(2))]
    cells_df = create_df(spark, "a int, b int, tokens double", rows)
    targets = {"a": {0: 5, 1: 3, 2: 2}}
    raked_df = rake(
        cells_df, targets | {"b": 0.0}, 0.2, max_cells_per_task=max_cells_per_task
    )
    for a, b, probability in raked_df.collect():
        assert probability == pytest.approx(reference[a, b] / tokens[a, b], rel=1e-3)


def test_single_task_and_distributed_raking_converge_identically(spark, caplog):
    cells_df = create_df(spark, CELLS_SCHEMA, SKEWED_CELLS)
    targets = {"a": 0.0, "b": 0.0}
    single_task_rates, distributed_rates = (
        {
            (a, b): rate
            for a, b, rate in rake(
                cells_df, targets, 0.2, max_cells_per_task=n
            ).collect()
        }
        for n in (1000, 1)
    )
    assert distributed_rates == pytest.approx(single_task_rates, rel=1e-12)
    assert "still off" not in caplog.text


@pytest.mark.parametrize("max_cells_per_task", [1000, 1])
def test_raking_stops_at_max_sweeps_and_logs_residual_error(
    spark, caplog, max_cells_per_task
):
    reference = np.reshape([tokens for *_, tokens in SKEWED_CELLS], (2, 2))
    reference *= 180 / reference.sum(axis=1, keepdims=True)
    reference *= 180 / reference.sum(axis=0)
    error = np.abs(reference.sum(axis=1) - 180).sum() / 360
    cells_df = create_df(spark, CELLS_SCHEMA, SKEWED_CELLS)
    rake(
        cells_df,
        {"a": 0.0, "b": 0.0},
        0.2,
        max_sweeps=1,
        max_cells_per_task=max_cells_per_task,
    )
    assert f"after 1 sweeps, a margin is still off by {100 * error:.4g}%" in caplog.text


def test_sample_matches_target_shares_regardless_of_partitioning(spark):
    rows = [
        (n, "web" if n % 5 else None, "xyz"[n % 3], 10 + n % 7) for n in range(20_000)
    ]
    docs_df = create_df(spark, PROFILES_SCHEMA, rows)
    targets = {"source": {"web": 1, None: 1}, "lang": 1.0}
    mixture_df = calibrate_mixture(docs_df, targets, 0.3)
    tokens_per_source = 0.15 * sum(row[3] for row in rows)
    sampled_tokens = sum_tokens_by(collect_records(mixture_df), "source", "sampled")
    assert sampled_tokens == pytest.approx(
        {"web": tokens_per_source, None: tokens_per_source}, rel=0.05
    )
    assert to_multiset(
        calibrate_mixture(docs_df.repartition(3), targets, 0.3)
    ) == to_multiset(mixture_df)


def test_handles_edge_case_rows_and_infeasible_targets(spark):
    rows = [
        (1, "big", "x", 1000, "old"),
        (1, "big", "x", 1000, "old"),
        (2, "small", None, 10, "old"),
        (3, "unlisted", "x", 90, "old"),
        (None, "big", "x", None, "old"),
        (5, "big", "x", -4, "old"),
    ]
    docs_df = create_df(
        spark, f"{PROFILES_SCHEMA}, probability string", rows
    ).withColumnRenamed("lang", "tokens")
    actual = collect_records(
        calibrate_mixture(docs_df, {"source": {"big": 1, "small": 1, "absent": 9}}, 0.5)
    )
    rates = {(row["source"], round(row["probability"], 4)) for row in actual}
    assert len(actual) == 6 and rates == {
        ("big", 0.2625),
        ("small", 1),
        ("unlisted", 0),
    }


@pytest.mark.parametrize("rows", [[], [(1, "web", "x", 0)]])
def test_probability_defaults_to_target_share_without_tokens(spark, rows):
    mixture_df = calibrate_mixture(
        create_df(spark, PROFILES_SCHEMA, rows), {"source": 0.5}, 0.4
    )
    assert [row["probability"] for row in collect_records(mixture_df)] == [0.4] * len(
        rows
    )


def test_assigns_topics_and_counts_words(spark):
    texts = [
        None,
        "",
        "a GOAL",
        "vote for\tthe  goal",
        "goal: vote in the poll",
        "x " * 200_000,
    ]
    keywords = {"sport": ["goal"], "politics": ["vote", "poll"]}
    tagged_df = with_keyword_topic(
        create_df(spark, DOCS_SCHEMA, list(enumerate(texts))), keywords
    )
    assert [
        tuple(row) for row in tagged_df.select("topic", count_words()).collect()
    ] == [
        ("general", 0),
        ("general", 0),
        ("sport", 2),
        ("sport", 4),
        ("politics", 5),
        ("general", 200_000),
    ]
