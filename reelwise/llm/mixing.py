"""Mix sources to target weights using Pareto order sampling.

A source that should contribute `r` times its size first gets `floor(r)` guaranteed copies of every
document. The remaining words are sampled without replacement (Rosén, 1997): each document has an
inclusion probability `p` proportional to its priority, draws a uniform `u`, and is ranked by the
odds of `u` divided by the odds of `p`. The sample size is fixed in words: the sample is the prefix
of that ranking whose word count is closest to the source's remaining budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    log1p,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelwise.llm.corpus import join_to_documents
from reelwise.operators.relational import skew_aware_join
from reelwise.operators.running import with_preceding_totals
from reelwise.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to sources sorted by code point, with the null source last."""
    sources_df = docs.select("source").distinct()
    numbered_df = with_preceding_totals(
        sources_df.withColumns({"one": lit(1), "is_null": isnull("source")}),
        "one",
        ["is_null", "source"],
        {"number": "one"},
    )
    weight = lit([float(value) for value in weights])[col("number") % len(weights)]
    return numbered_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights_df: DataFrame,
    total_share: float = 1.5,
    max_epochs: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    A budget of `total_share` times the corpus word count is allocated according to `weights_df`
    (`source`, `weight`). Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources. `priority` is an expression over `docs`, such as
    a quality score. It defaults to `log1p(size)`, so stubs are sampled less often than full texts.

    Returns, per row, `doc_id`, `source`, `size` in words, `source_size`, `target`, `taken` words,
    `copies`, the inclusion `probability` of one extra copy, and the `row_hash` that `apply_mix`
    joins on. Each source's selected word count is within half a document of its target. The result
    is deterministic for the same rows and seed, regardless of row order or partitioning.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null and empty texts have size 0 and are never selected. A null or non-positive priority ranks
    last, and ties go to the smaller id. Duplicate rows all count, but are sampled as one unit.
    Rows with a null `doc_id` are dropped, other columns are ignored, and empty input gives an
    empty plan.
    """
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    sized_df = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id",
        _row_hash(docs).alias("row_hash"),
        _stratum(),
        word_count.alias("size"),
        (log1p(word_count) if priority is None else priority)
        .cast("double")
        .alias("priority"),
    )
    positive_priority = greatest(nanvl("priority", lit(0.0)), lit(1e-12))
    units_df = materialize(
        sized_df.groupBy("doc_id", "row_hash", "stratum", "size").agg(
            F.max(least(positive_priority, lit(1e12))).alias("priority"),
            count("*").alias("n_rows"),
            F.sum("size").alias("words"),
        )
    )
    targets_df = _compute_source_targets(units_df, weights_df, total_share, max_epochs)
    sampled_df = _pareto_sample(
        skew_aware_join(
            units_df, _with_sampling_level(targets_df, units_df), "stratum"
        ),
        seed,
    )

    copies = when(col("size") > 0, col("whole") + col("drawn").cast("int")).otherwise(0)
    return sampled_df.withColumn("_repeat", explode(sequence(lit(1), "n_rows"))).select(
        "doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "probability",
        "row_hash",
    )


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its planned number of `copies`, preserving all columns."""
    selected_df = materialize(
        plan_df.filter("copies > 0").select("doc_id", "row_hash", "copies").distinct()
    )
    join_condition = [
        docs["doc_id"] == selected_df["doc_id"],
        _row_hash(docs) == selected_df["row_hash"],
    ]
    return (
        join_to_documents(docs, selected_df, join_condition, "inner")
        .select(
            struct(docs["*"]).alias("row"),
            explode(sequence(lit(1), selected_df["copies"])),
        )
        .select("row.*")
    )


def _compute_source_targets(
    units_df: DataFrame, weights_df: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, split into `whole` epochs and a `remainder` in words."""
    valid_weights_df = weights_df.filter(~isnan("weight") & (col("weight") > 0))
    sources_df = materialize(
        units_df.groupBy("stratum")
        .agg(F.sum("words").alias("source_size"))
        .join(
            valid_weights_df.groupBy(_stratum()).agg(F.max("weight").alias("weight")),
            "stratum",
            "left",
        )
        .withColumns({"cap": col("source_size") * max_epochs, "corpus": lit(0)})
    )
    budget_df = sources_df.groupBy("corpus").agg(
        (F.sum("source_size") * total_share).alias("due")
    )
    level_row = _solve_water_filling(sources_df, budget_df, "corpus").first()
    allocation = zeroifnull("weight") * (level_row["level"] if level_row else 0.0)
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    return (
        sources_df.select(
            "stratum", "source_size", least(allocation, "cap").alias("target")
        )
        .withColumn("whole", full_epochs)
        .withColumn("remainder", col("target") - col("whole") * col("source_size"))
    )


def _with_sampling_level(targets_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Add the `level` at which a source's expected sampled word count equals its remainder.

    Each unit's inclusion probability is `min(1, level * priority)`.
    """
    priority_groups_df = (
        units_df.groupBy("stratum", "priority")
        .agg(F.sum("words").alias("cap"))
        .withColumn("weight", col("cap") * col("priority"))
    )
    budget_df = targets_df.select("stratum", col("remainder").alias("due"))
    return materialize(
        targets_df.join(
            _solve_water_filling(priority_groups_df, budget_df, "stratum"),
            "stratum",
            "left",
        )
    )


def _solve_water_filling(
    items_df: DataFrame, budget_df: DataFrame, group_col: str
) -> DataFrame:
    """Find each group's `level` at which `min(cap, level * weight)` sums to the budget `due`.

    Items saturate in order of `cap / weight`. Assuming that only a prefix of them is saturated
    gives a lower bound on the level, and the largest of these bounds is the solution.
    """
    cumulative_df = with_preceding_totals(
        items_df.filter("weight > 0").withColumn(
            "full_at", try_divide("cap", "weight")
        ),
        group_col,
        ["full_at", "cap"],
        {"full": "cap", "spent": "weight"},
    )
    totals_df = (
        items_df.groupBy(group_col)
        .agg(F.sum("weight").alias("total_weight"))
        .join(budget_df, group_col)
    )
    remaining_weight = greatest(col("total_weight") - col("spent"), "weight")
    lower_bound = (col("due") - col("full")) / remaining_weight
    joined_df = skew_aware_join(
        cumulative_df, materialize(totals_df), group_col, skewed_like=items_df
    )
    return joined_df.groupBy(group_col).agg(F.max(lower_bound).alias("level"))


def _pareto_sample(units_df: DataFrame, seed: int) -> DataFrame:
    """Add each sampling unit's inclusion `probability` and a `drawn` flag for selected units."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "row_hash"), 12)
    uniform = (bits + 0.5) / 2**52
    probability = col("probability")
    odds_ratio = try_divide(uniform * (1 - probability), (1 - uniform) * probability)
    ranked_df = with_preceding_totals(
        units_df.withColumn(
            "probability", least(zeroifnull("level") * col("priority"), lit(1.0))
        ).withColumn("rank", coalesce(odds_ratio, lit(float("inf")))),
        "stratum",
        ["rank", "doc_id", "row_hash"],
        {"words_before": "words"},
    )
    midpoint = col("words_before") + col("words") / 2
    return ranked_df.withColumn("drawn", midpoint < col("remainder"))


def _stratum() -> Column:
    """Wrap `source` in a struct to make it a null-safe join and grouping key."""
    return struct("source").alias("stratum")


def _row_hash(docs: DataFrame) -> Column:
    return F.hash(coalesce(docs["text"], lit("")), docs["source"])
