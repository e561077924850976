"""Mix sources to target weights with exact word budgets, using only DataFrame functions.

Each document gets a pseudorandom hash key. Within a source, the budget is filled with as many full epochs as fit,
and the remainder is taken by cumulative word count in key order. The keys are uniform, so their leading bits split a
source of any size into even ranges. Each range is sorted in one task, and a small table of range totals provides its
starting word offset. Only duplicate rows can skew a range; skewed ranges are sorted across multiple tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    NON_SPACE,
    SPACE,
    to_positional_columns,
    positional_column_names,
    named,
    restore_columns,
    word_count,
)
from riskloom.operators.ranking import add_row_numbers_large_groups, add_running_totals
from riskloom.runtime import limits, workspace
from riskloom.runtime.measured import SizedTable

RANGES_PER_PARTITION = 8

# A range is skewed if it exceeds both the per-task row limit and this multiple of its source's mean rows per range.
SKEW_FACTOR = 4

_RANGE_KEYS = ["origin", "key_range"]


@dataclass(frozen=True)
class Mixture:
    """Configuration for a source mixture.

    Attributes:
        weights: A mapping from source to weight, where omitted sources have weight 0; or a sequence of weights
            assigned round-robin to the sources in code point order, nulls last.
        total_ratio: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum number of passes over a source. Any shortfall is redistributed to other sources by weight.
        seed: Random seed for sampling the documents of a partial epoch.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_ratio: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_ratio, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and neither they nor its ratio or epochs may be negative"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken``, replacing any existing columns with those names.

    ``size`` is the row's word count, ``target`` is its source's word budget, and ``taken`` is the number of words
    sampled from the row across all epochs. For each source, ``taken`` sums to exactly the rounded target.

    Null or empty texts have size 0 and contribute no words. Null is treated as a regular source. Duplicate rows count
    separately, and ids may be null. Empty input returns an empty plan. The result is independent of partitioning.
    """
    plan_df = _build_row_plans(docs, mixture, id_col, text_col, source_col)
    return plan_df.select(
        *restore_columns(docs, "size", "source_size", "target", "taken")
    )


def mix(
    docs: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mixed corpus described by :func:`plan_mix`, emitting each row once per epoch that uses it.

    The input columns are preserved. At most one row per source is truncated, after the word that fills the budget.
    """
    plan_df = _build_row_plans(docs, mixture, id_col, text_col, source_col).filter(
        "taken > 0"
    )
    epochs_df = plan_df.withColumn(
        "words_left", F.expr("explode(sequence(taken, 1, -size))")
    )
    text_alias = positional_column_names(docs)[docs.columns.index(text_col)]
    words = F.split(text_alias, f"(?<={NON_SPACE})(?={SPACE})")
    truncated_text = F.array_join(
        F.slice(words, 1, F.col("words_left").cast("int")), ""
    )
    fits_budget = F.col("words_left") >= F.col("size")
    return epochs_df.withColumn(
        text_alias, F.when(fits_budget, F.col(text_alias)).otherwise(truncated_text)
    ).select(*restore_columns(docs))


def compute_source_targets(sources_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` to a DataFrame of ``source`` and ``source_size``. Scales to any number of sources.

    Uses water-filling: each source gets ``level`` words per unit of weight, up to its capacity. Sources saturate in
    order of capacity per weight. Assuming that a prefix of them is saturated gives a lower bound on the level, and
    the largest such bound is exact.
    """
    weighted_df = _with_weights(
        sources_df.withColumn("corpus", F.lit(0)), mixture.weights
    )
    saturation_df = weighted_df.withColumn(
        "full_at", F.try_divide("source_size", "weight")
    )
    cumulative_df = add_running_totals(
        saturation_df, ["corpus"], ["full_at", "source"], ["source_size", "weight"]
    )
    remaining_words = mixture.total_ratio * F.col(
        "source_size_total"
    ) - mixture.max_epochs * F.col("source_size_before")
    lower_bound = F.try_divide(
        remaining_words, F.col("weight_total") - F.col("weight_before")
    )
    level = cumulative_df.filter("weight > 0").agg(F.max(lower_bound)).first()[0] or 0.0
    target = F.least(
        F.col("source_size") * float(mixture.max_epochs), F.col("weight") * level
    )
    return cumulative_df.select("source", "source_size", target.alias("target"))


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked_df = add_running_totals(
        sources_df.withColumn("sources", F.lit(1)), ["corpus"], ["source"], ["sources"]
    )
    weight_index = (F.col("sources_before") % len(weights)).cast("int")
    return ranked_df.select(
        *sources_df.columns,
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def _build_row_plans(
    docs: DataFrame, mixture: Mixture, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (RANGES_PER_PARTITION * n_partitions).bit_length()
    key = F.xxhash64(F.lit(mixture.seed), named(id_col), named(text_col))
    # Structs with null fields compare equal, so wrapping the source makes it a null-safe join key.
    keyed_df = docs.select(
        *to_positional_columns(docs),
        F.struct(named(source_col).alias("source")).alias("origin"),
        word_count(named(text_col)).alias("size"),
        key.alias("key"),
    ).withColumn("key_range", F.shiftright("key", 64 - range_bits))

    totals_df = keyed_df.groupBy(*_RANGE_KEYS).agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    offsets_df = _with_prefix_sums(
        keyed_df,
        _build_range_plans(
            workspace.materialize(totals_df, "key_ranges"), mixture, range_bits
        ),
    )

    budget = F.round("target").cast("long")
    epoch_words = F.greatest("source_size", F.lit(1))
    start_offset = F.col("range_start") + F.col("size_before")
    partial_epoch_words = F.greatest(
        F.least(budget % epoch_words - start_offset, "size"), F.lit(0)
    )
    return offsets_df.withColumn(
        "taken",
        F.call_function("div", budget, epoch_words) * F.col("size")
        + partial_epoch_words,
    )


def _build_range_plans(
    ranges_df: DataFrame, mixture: Mixture, range_bits: int
) -> SizedTable:
    """Compute each key range's starting word offset, skew flag (``crowded``), source size and source target."""
    sources_df = ranges_df.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = compute_source_targets(sources_df, mixture).select(
        F.struct("source").alias("origin"), "source_size", "target"
    )
    mean_range_rows = F.sum("n_rows").over(Window.partitionBy("origin")) / (
        1 << range_bits
    )
    skew_threshold = F.greatest(
        SKEW_FACTOR * mean_range_rows,
        F.lit(limits.GROUP_ROWS.of(ranges_df.sparkSession)),
    )
    start_offset = _count_preceding_words(["origin"], ["key_range"])
    offsets_df = ranges_df.select(
        *_RANGE_KEYS,
        start_offset.alias("range_start"),
        (F.col("n_rows") > skew_threshold).alias("crowded"),
    )
    return SizedTable.materialize(offsets_df.join(targets_df, "origin"), "range_plans")


def _with_prefix_sums(keyed_df: DataFrame, range_plans: SizedTable) -> DataFrame:
    """Join each row to its range plan and add ``size_before``, the word count of the preceding rows in that range."""

    def add_window_prefix_sums(df: DataFrame) -> DataFrame:
        return df.join(range_plans.join_side(), _RANGE_KEYS).withColumn(
            "size_before", _count_preceding_words(_RANGE_KEYS, ["key", "size"])
        )

    if range_plans.rows.filter("crowded").isEmpty():
        return add_window_prefix_sums(keyed_df)
    skewed_ranges_df = SizedTable.materialize(
        range_plans.rows.filter("crowded"), "crowded_ranges"
    ).join_side()
    numbered_df = add_row_numbers_large_groups(
        keyed_df.join(skewed_ranges_df, _RANGE_KEYS),
        _RANGE_KEYS,
        ["key", "size"],
        "place",
    )
    skewed_sums_df = add_running_totals(
        numbered_df, _RANGE_KEYS, ["place"], ["size"]
    ).drop("place", "size_total")
    return add_window_prefix_sums(
        keyed_df.join(skewed_ranges_df, _RANGE_KEYS, "left_anti")
    ).unionByName(skewed_sums_df)


def _count_preceding_words(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(running_window) - F.col("size")
