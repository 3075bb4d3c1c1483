"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with full copies of the source, and the remainder becomes a word
quota. Every document is assigned an inclusion probability. Documents with probability 1 are always
selected; the rest are ranked by random odds divided by inclusion odds and selected until the quota is
filled. The sample size is therefore fixed in words rather than documents, whose lengths vary too much
to hit a target. All steps are DataFrame expressions. None sorts an entire source, and the only
unpartitioned windows run over one row per source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from quayline.llm.corpus import WORD_PATTERN, settle
from quayline.operators.relational import join_aggregate, aggregate_by

Weights = Mapping[str | None, float] | Sequence[float]

# Composite row key that works even with null or duplicate ids. Rows with the same key are treated as duplicates.
_ROW_IDENTITY = (
    "struct(bigint(doc_id) AS doc_id, string(source) AS source, xxhash64(text) AS text)"
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix with `share` times the word count of `docs`.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a sequence of weights
    assigned round-robin to the sources in code point order, nulls last. Each source is capped at
    `max_repeats` repeats, and any shortfall is redistributed to the others by weight. A document's
    probability of an extra copy scales with its size to the power `length_bias`: 0 is uniform, and 1 is
    proportional to size. Each source ends up within half a document of its target, and the result depends
    only on the input rows and `seed`.

    Returns one row per input row: doc_id, size (in words), source_size, target, taken (size times copies),
    source, copies and inclusion (the probability of an extra copy). A null source is treated as a separate
    source. Null or blank texts have size 0 and are never selected. Null and duplicate ids get no special
    handling; rows with the same id, source and text are selected or skipped together. Texts are never
    truncated. Other columns are ignored.
    """
    plan = _build_sampling_plan(docs, weights, share, max_repeats, length_bias, seed)
    per_row = plan.withColumn("row", explode(sequence(lit(1), "twins")))
    return per_row.selectExpr(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "inclusion",
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated the number of times computed by `plan_mix`.

    Row order is randomized within each partition so that packing does not place a document's copies together.
    """
    copy_counts = (
        _build_sampling_plan(docs, weights, share, max_repeats, length_bias, seed)
        .where("copies > 0")
        .select("identity", "copies")
    )
    selected = docs.select(
        expr(_ROW_IDENTITY).alias("identity"), struct("*").alias("row")
    ).join(copy_counts, "identity")
    replicated = selected.withColumn("copy", explode(sequence(lit(1), "copies")))
    return replicated.sortWithinPartitions(
        xxhash64(lit(seed), "copy", "identity")
    ).select("row.*")


def _build_sampling_plan(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_repeats: int,
    length_bias: float,
    seed: int,
) -> DataFrame:
    """Return one row per sampling unit: a group of rows with the same row key, whose count is `twins`."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_repeats, length_bias) < 0:
        raise ValueError(
            "a mix needs weights, and none of its parameters may be negative"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        expr(_ROW_IDENTITY).alias("identity"), word_count.alias("size")
    )
    # Wrap the source in a struct to make it a null-safe join key.
    units = settle(
        aggregate_by(doc_sizes, ["identity", "size"], twins="count(*)")
    ).selectExpr(
        "*",
        "struct(identity.source) AS stratum",
        "size * twins AS words",
        f"pow(size, {length_bias}D) AS measure",
    )
    size_histogram = settle(
        aggregate_by(
            units, ["stratum", "measure"], words="sum(words)", units="count(*)"
        )
    )
    sources = _compute_source_targets(size_histogram, weights, share, max_repeats)
    quotas = join_aggregate(
        size_histogram, sources.select("stratum", "quota"), ["stratum"]
    )
    sampling_rates = _compute_water_fill_level(
        quotas, ["stratum"], room="words", weight="words * measure", amount="quota"
    )
    sources = settle(sources.join(sampling_rates, "stratum", "left"))
    return _sample_units(units.join(sources, "stratum"), seed).selectExpr(
        "*", "stratum.source", "if(size > 0, whole + int(drawn), 0) AS copies"
    )


def _compute_source_targets(
    size_histogram: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Return one row per source, with its target split into full copies (`whole`) and remaining words (`quota`)."""
    sources = aggregate_by(
        size_histogram, ["stratum"], source_size="sum(words)", units="sum(units)"
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("stratum.source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        source_index = (
            row_number().over(Window.orderBy(asc_nulls_last("stratum.source"))) - 1
        )
        weight = lit([float(value) for value in weights])[source_index % len(weights)]
    sources = settle(sources.withColumn("weight", weight))
    with_budget = sources.withColumn(
        "amount", sources.agg(F.sum("source_size") * float(share)).scalar()
    )
    level = _compute_water_fill_level(
        with_budget,
        [],
        room=f"{max_repeats} * source_size",
        weight="weight",
        amount="amount",
    ).scalar()
    target = least(
        coalesce(level, lit(0.0)) * col("weight"),
        col("source_size") * float(max_repeats),
    )
    return sources.withColumn("target", target).selectExpr(
        "*",
        "coalesce(floor(try_divide(target, source_size)), 0) AS whole",
        "target - whole * source_size AS quota",
    )


def _compute_water_fill_level(
    df: DataFrame, keys: list[str], room: str, weight: str, amount: str
) -> DataFrame:
    """Return, per key, the `level` at which least(room, level * weight) sums to `amount`, or all rows are at capacity.

    Rows reach their capacity (`room`) in order of room / weight. Each row estimates the level by assuming
    that only the preceding rows are at capacity. Every estimate is a lower bound and one is exact, so the
    level is their maximum.
    """
    df = df.selectExpr(
        *keys, f"{room} AS room", f"{weight} AS weight", f"{amount} AS amount"
    ).where("weight > 0")
    window = Window.partitionBy(*keys).orderBy(col("room") / col("weight"), "room")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    remaining_amount = col("amount") - coalesce(
        F.sum("room").over(preceding_rows), lit(0)
    )
    remaining_weight = F.sum("weight").over(all_rows) - coalesce(
        F.sum("weight").over(preceding_rows), lit(0)
    )
    estimates = df.withColumn(
        "level", remaining_amount / greatest(remaining_weight, "weight")
    )
    return aggregate_by(estimates, keys, level="max(level)")


def _sample_units(units: DataFrame, seed: int) -> DataFrame:
    """Add the `inclusion` probability and `drawn`, which is true if at least half the unit fits in its source's quota.

    Running totals are computed in two levels, over rank buckets (`cell`). A source with n units has a few
    tens of times sqrt(n) buckets of fewer than sqrt(n) units each, so both windows stay small at any scale.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}L, identity), 12) + 0.5D) / pow(2, 52)"
    )
    ranked = units.selectExpr(
        "*",
        "if(size > 0, least(1D, coalesce(level, 0) * measure), 0D) AS inclusion",
        f"{uniform_expr} AS uniform",
        "if(inclusion < 1, ln(uniform / (1 - uniform)) - ln(inclusion / (1 - inclusion)), NULL) AS log_rank",
        "floor(log_rank * sqrt(units)) AS cell",
    )
    # Units with probability 1 have a null cell. Nulls sort first, so these units consume the quota before all others.
    cell_offsets = aggregate_by(
        ranked.where("inclusion > 0"), ["stratum", "cell"], words="sum(words)"
    ).selectExpr(
        "stratum",
        "cell",
        "sum(words) OVER (PARTITION BY stratum ORDER BY cell) - words AS carried",
    )
    running_total_expr = (
        "sum(words) OVER (PARTITION BY stratum, cell ORDER BY log_rank, identity)"
    )
    random_units = ranked.join(cell_offsets, ["stratum", "cell"]).withColumn(
        "drawn", expr(f"carried + {running_total_expr} - words / 2 <= quota")
    )
    deterministic_units = ranked.where("cell IS NULL").withColumn(
        "drawn", col("inclusion") == 1
    )
    return deterministic_units.unionByName(random_units.drop("carried"))
