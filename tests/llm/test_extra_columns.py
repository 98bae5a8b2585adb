"""Test every operator and stage on input columns that collide with internal column names."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tallyhouse import llm
from tallyhouse.llm.chat import format_chats
from tallyhouse.llm.embedding_dedup import group_duplicate_embeddings
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.mixing import calibrate_mixture, count_words
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.repeats import mark_repeats
from tests.llm.support import DOCS_SCHEMA, EMBEDDINGS_SCHEMA, prose
from tests.support import create_df, collect_records

SOURCE = "".join(
    path.read_text("utf-8") for path in Path(llm.__file__).parent.glob("*.py")
)
EDGE_CASE_COLUMNS = [
    "meta.url",
    "odd`name",
    "two words",
    "_lookup_doc_id",
    "_lookup__id",
    "_by0",
    "Place",
]
EXTRA_COLUMNS = (
    sorted({*re.findall(r'(?:alias|withColumn)\("(\w+)"', SOURCE)} - {"place"})
    + EDGE_CASE_COLUMNS
)


def crowded(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("mine").alias(name) for name in EXTRA_COLUMNS if name not in df.columns
    ]
    return df.select("*", *extra_columns)


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    texts = [
        (1, prose(1, 60)),
        (1, prose(1, 60)),
        (2, prose(1, 30) + prose(2, 90)),
        (3, None),
    ]
    rows = [(*row, "en", "web") for row in texts]
    return crowded(create_df(spark, f"{DOCS_SCHEMA}, lang string, source string", rows))


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert set(EDGE_CASE_COLUMNS) <= set(result.columns)
    assert all(
        row[name] == "mine"
        for row in collect_records(result)
        for name in EDGE_CASE_COLUMNS
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_preserve_extra_columns(spark, data_root, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert_extra_columns_preserved(stage(spark, docs, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "operator",
    [
        mark_repeats,
        lambda docs: calibrate_mixture(docs, {"source": 0.5}, 0.5, count_words()),
        lambda docs: extract_main_text(docs.withColumn("html", col("text")), True),
        lambda docs: identify_languages(docs, fit_language_model(docs, epochs=1)),
    ],
    ids=["repeats", "mixing", "main text", "language"],
)
def test_column_adding_operators_preserve_extra_columns(docs, operator):
    assert_extra_columns_preserved(operator(docs))


def test_other_operators_ignore_extra_columns(spark):
    vectors = crowded(
        create_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)])
    )
    assert (
        len(collect_records(find_nearest_neighbours(vectors, vectors, k=1, waves=1)))
        == 2
    )
    assert [
        row["n_links"]
        for row in collect_records(group_duplicate_embeddings(vectors, waves=1))
    ] == [1, 1]
    turns = create_df(
        spark, "conv_id long, turn int, role string, text string", [(1, 0, "user", "")]
    )
    assert [
        row["n_turns"] for row in collect_records(format_chats(crowded(turns)))
    ] == [1]
