"""Corpus preprocessing: quality filtering, two deduplication stages, mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
but the last preserve the columns of `docs`, including extras, and return no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from tallyhouse.llm import bpe, recipe
from tallyhouse.llm.batches import unique_column_name
from tallyhouse.llm.mixing import calibrate_mixture, count_words, with_keyword_topic
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import build_session
from tallyhouse.sources.storage import Passes, releasing_shuffles


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null text is
    scored as an empty string.
    """
    score_col = unique_column_name(docs, "score")
    scored = score_quality(docs, recipe.quality_model(spark, sf_dir), score_col)
    return scored.filter(col(score_col) >= recipe.MIN_QUALITY).drop(score_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the smallest id in each cluster.

    Null and blank texts form one cluster. Rows with a null id are retained.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages after their first occurrence and recompute `n_chars` if present.

    Documents whose text is removed entirely are dropped. Null or empty input texts and duplicate
    rows are retained.
    """
    deduplicated = remove_repeats(docs, recipe.MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to flatten the token distribution across sources, languages and topics.

    A null source or language is a separate category. Duplicate rows are kept or dropped together.
    """
    wrapped = docs.select("doc_id", "text", "source", "lang", struct("*").alias("row"))
    tagged = with_keyword_topic(wrapped, recipe.TOPIC_KEYWORDS)
    calibrated = calibrate_mixture(
        tagged, recipe.MIXTURE_TARGETS, recipe.TOKEN_SHARE, count_words()
    )
    return calibrated.filter("sampled").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with BPE `token_ids` and `n_tokens`. Null or empty text yields no tokens."""
    encoded = bpe.encode(docs, recipe.vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", sample_to_targets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet in shared scratch space, so executor loss
    recomputes at most one stage. Each checkpoint is released once the next is written.
    """
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    checkpoints = Passes()
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
