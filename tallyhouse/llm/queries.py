"""Queries that run each corpus operator on a folder of `NAME.parquet` tables with default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, lower, lpad, sha2, size

from tallyhouse.llm import bpe, recipe
from tallyhouse.llm.batches import encode_utf8
from tallyhouse.llm.chat import format_chats
from tallyhouse.llm.embedding_dedup import group_duplicate_embeddings
from tallyhouse.llm.example_pages import build_example_pages
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.main_text import extract_main_text, fit_block_tree
from tallyhouse.llm.mixing import calibrate_mixture, count_words, with_keyword_topic
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.recipe import read_corpus_table
from tallyhouse.llm.repeats import mark_repeats
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.training import is_held_out
from tallyhouse.sources.storage import materialize


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label. Training excludes the held-out set."""
    docs = read_corpus_table(spark, folder, "documents")
    scored = score_quality(docs, recipe.quality_model(spark, folder))
    predicted = (col("score") >= recipe.MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's categories, token count, sampling probability and sampled flag."""
    docs = with_keyword_topic(
        read_corpus_table(spark, folder, "documents"), recipe.TOPIC_KEYWORDS
    )
    doc_stats = docs.select(
        "doc_id", *recipe.MIXTURE_TARGETS, count_words().alias("n_tokens")
    )
    return calibrate_mixture(
        materialize(doc_stats), recipe.MIXTURE_TARGETS, recipe.TOKEN_SHARE
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = extract_main_text(pages, fit_block_tree(build_example_pages(spark)))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Repair each conversation and format it as ChatML, with the spans to train on."""
    return format_chats(read_corpus_table(spark, folder, "conversations"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0), k=10
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of the remainder."""
    marked = mark_repeats(
        read_corpus_table(spark, folder, "documents"), recipe.MIN_REPEAT_BYTES
    )
    n_bytes = length(encode_utf8("text")).cast("long")
    return marked.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return group_duplicate_embeddings(embeddings, min_cosine=0.98, within="label")


def token_round_trip(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    token_ids_str = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.round_trip(docs, recipe.vocabulary(rank_file)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. Training excludes the held-out set."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")
