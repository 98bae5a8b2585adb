"""Test the hash prefilter used to match words to terms without a shuffle, on synthetic data."""

from pyspark.sql.functions import xxhash64
from tallyhouse.operators.joins import prefilter_by_hash


def test_hash_prefilter_keeps_all_matches_with_few_false_positives(spark):
    matching_ids = range(-10_000, 10_000, 7)
    lookup_df = spark.range(matching_ids.start, matching_ids.stop, matching_ids.step)
    candidate_rows = prefilter_by_hash(
        spark.range(-10_000, 10_000), lookup_df, xxhash64("id")
    ).collect()
    assert {row.id for row in candidate_rows} >= set(matching_ids)
    assert len(candidate_rows) < len(matching_ids) + 20
