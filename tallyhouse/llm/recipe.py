"""Settings, models and inputs shared by the built-in queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.quality import QualityModel, fit_quality_model
from tallyhouse.llm.training import is_held_out
from tallyhouse.sources.storage import Folder

# Below 0.5, since dropping good text costs more than keeping some low-quality text.
MIN_QUALITY = 0.3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_REPEAT_BYTES = 100
RANK_FILE = "byte_bpe_50k.tiktoken"

# Smoothing exponents for the category shares. Sources are flattened most, so that none dominates.
MIXTURE_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
TOKEN_SHARE = 0.6
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "all rights reserved"),
    "technical": ("password", "token", "api_key", "function("),
    "contact": ("@", "phone", "+1 ("),
}

_TASK_BYTES = 1 << 20
_SMALL_FILE_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `NAME.parquet`, repartitioning a single small file that would otherwise run as one task."""
    location = Folder(spark, f"{folder}/{name}.parquet")
    df = spark.read.parquet(location.uri)
    file_size = location.size_bytes() if location.is_file() else 0
    if not 2 * _TASK_BYTES <= file_size <= _SMALL_FILE_BYTES:
        return df
    return df.repartition(
        min(file_size // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit a quality model on the folder's labelled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, folder, "documents"), labels)


def vocabulary(rank_file: str | None = None) -> Vocabulary:
    """Load the vocabulary from `rank_file`, which defaults to `RANK_FILE` in `$TOKENIZER_DIR`."""
    if not rank_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a rank file, or set TOKENIZER_DIR to the folder of {RANK_FILE}"
        )
    return Vocabulary.read(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
