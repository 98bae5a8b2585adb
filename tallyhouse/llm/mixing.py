"""Sample a corpus to match target token shares by source, language, topic or other dimensions.

Documents are first aggregated into cells, one for each combination of categories. Iterative
proportional fitting (Deming and Stephan, 1940) then rakes the cells' sampling probabilities until
every marginal matches its target. The implementation uses only the DataFrame API.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.batches import unique_column_name, uniform
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.storage import Passes

log = logging.getLogger(__name__)

# Either a weight for each category, or an exponent applied to the category sizes: 1 preserves the
# existing shares, and 0 makes them uniform.
Target = Mapping[object, float] | float

_SWEEPS_PER_CONVERGENCE_CHECK = 6


def count_words(text_col: str = "text") -> Column:
    """Count whitespace-separated words as a cheap proxy for tokens. Null counts as 0."""
    return coalesce(regexp_count(text_col, lit(r"\S+")), lit(0)).cast("long")


def with_keyword_topic(
    docs: DataFrame,
    keywords: Mapping[str, Sequence[str]],
    default_topic: str = "general",
) -> DataFrame:
    """Add the `topic` with the most case-insensitive keyword matches in `text`.

    Ties go to the topic listed first. A null text, or one with no matches, gets `default_topic`.
    """
    lower_col = unique_column_name(docs, "lowered")

    def count_hits(words: Sequence[str]) -> Column:
        matches = [col(lower_col).contains(word.lower()).cast("int") for word in words]
        return reduce(add, matches, lit(0))

    scores = [
        struct(
            count_hits(words).alias("hits"),
            lit(-i).alias("place"),
            lit(name).alias("name"),
        )
        for i, (name, words) in enumerate([(default_topic, ()), *keywords.items()])
    ]
    prepared = docs.withColumn(lower_col, lower(coalesce("text", lit(""))))
    return prepared.withColumn("topic", array_max(array(*scores))["name"]).drop(
        lower_col
    )


def _target_weight(target: Target, category: Column, size: Column) -> Column:
    if not isinstance(target, Mapping):
        return F.pow(size, float(target))
    if any(weight < 0 for weight in target.values()):
        raise ValueError("target weights must not be negative")
    cases = [
        when(category.eqNullSafe(name), float(weight))
        for name, weight in target.items()
    ]
    return coalesce(*cases, lit(0.0))


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 60,
    max_cells_per_task: int = 200_000,
) -> DataFrame:
    """Compute each cell's sampling `probability`, given its `tokens` and a column per target.

    Each step scales the probabilities to match one marginal's target and clips them at 1.
    Convergence is checked on every sixth sweep over the marginals, and is reached if that sweep
    moved less than `tolerance` of the sample between cells. At `max_sweeps`, a warning reports the
    largest marginal error if it exceeds `tolerance`. Up to `max_cells_per_task` cells are raked in
    a single partition to avoid a shuffle per step; larger inputs use joins, with the same result
    up to rounding.
    """
    passes = Passes()
    cells = passes.store(cells.select(*targets, col("tokens").cast("double")))
    cell_count, total = cells.agg(count("*"), F.sum("tokens")).first()
    single_partition = cell_count <= max_cells_per_task
    tokens = col("tokens")
    probability = col("probability")
    marginal = col("margin")

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if single_partition else df

    def with_marginal(df: DataFrame, dimension: str, value: Column) -> DataFrame:
        if single_partition:
            return df.withColumn(
                "margin", F.sum(value).over(Window.partitionBy(dimension))
            )
        marginals = df.groupBy(dimension).agg(F.sum(value).alias("margin"))
        return lookup(df.drop("margin"), marginals, [dimension], nulls_match=True)

    cells = cells.withColumn("probability", lit(float(token_share)))
    if not total:
        return cells.drop("tokens")
    for dimension, target in targets.items():
        marginal_df = with_marginal(coalesce_if_small(cells), dimension, tokens)
        weight = _target_weight(target, col(dimension), marginal)
        # Prorate each category's weight across its cells so that the category is counted once.
        (weight_sum,) = marginal_df.agg(
            F.sum(weight * try_divide(tokens, marginal))
        ).first()
        target_tokens = weight * (
            token_share * total / weight_sum if weight_sum else 0.0
        )
        cells = passes.store(
            marginal_df.withColumn(f"wanted_{dimension}", target_tokens)
        )

    def share_of_sample(df: DataFrame, amount: Column) -> float:
        return (
            df.agg(try_divide(F.sum(amount), lit(token_share * total))).first()[0]
            or 0.0
        )

    def marginal_error(dimension: str) -> float:
        residual = F.sum(tokens * probability) - F.max(f"wanted_{dimension}")
        return share_of_sample(
            cells.groupBy(dimension).agg(residual.alias("margin")), F.abs(marginal)
        )

    cells = coalesce_if_small(cells)
    for sweep in range(1, max_sweeps + 1):
        cells = cells.withColumn("before", probability)
        for dimension in targets:
            factor = try_divide(f"wanted_{dimension}", marginal)
            scaled = least(probability * coalesce(factor, lit(1.0)), lit(1.0))
            cells = with_marginal(cells, dimension, tokens * probability)
            cells = cells.withColumn("probability", scaled)
        should_check = sweep % _SWEEPS_PER_CONVERGENCE_CHECK == 0
        is_last = sweep == max_sweeps
        if should_check or is_last or not single_partition:
            cells = coalesce_if_small(passes.store(cells))
        token_delta = tokens * F.abs(probability - col("before"))
        if (
            should_check
            and not is_last
            and share_of_sample(cells, token_delta) <= tolerance
        ):
            break
    else:
        if (error := max(map(marginal_error, targets), default=0.0)) > tolerance:
            message = (
                "mixing: after %d sweeps, a margin is still off by %.4g%% of the sample"
            )
            log.warning(message, max_sweeps, 100 * error)
    return cells.select(*targets, "probability")


def calibrate_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tokens: Column | str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add each document's sampling `probability` and a `sampled` flag.

    The keys of `targets` are columns of `docs`. In expectation, the sample contains `token_share`
    of all `tokens`, distributed according to each target. Sampling is without replacement, so a
    category that is too small for its target is included almost entirely, and the sample is
    smaller than requested.

    Null is treated as a regular category, and categories missing from a weight mapping are
    excluded. Null or negative token counts are treated as 0. The random draw depends only on `seed`
    and `doc_id`, so rows with the same id, including null, share one draw. All rows and other
    columns are preserved; existing output columns are overwritten.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one target, and a token share above 0 and up to 1"
        )
    keys = {unique_column_name(docs, f"by{i}"): name for i, name in enumerate(targets)}
    keyed = docs.withColumns({key: col(name) for key, name in keys.items()})
    cells = keyed.groupBy(*keys).agg(F.sum(greatest(tokens, lit(0))).alias("tokens"))
    raked = rake(cells, {key: targets[name] for key, name in keys.items()}, token_share)
    joined = lookup(
        keyed.drop("probability"), raked, list(keys), nulls_match=True
    ).drop(*keys)
    draw = uniform(lit(seed), col("doc_id"))
    return joined.withColumn("sampled", draw < col("probability"))
