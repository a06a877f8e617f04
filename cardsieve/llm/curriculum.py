"""Curriculum data mixing with source weights that vary over the course of training."""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cardsieve.llm.frames import (
    digest,
    evaluate_once,
    join_lookup,
    packed,
    split_on_whitespace,
    stored_result,
    unpack_rows,
    text_or_empty,
    with_prefix_sums,
)
from cardsieve.operators.joins import broadcast_if_small
from cardsieve.scratch import materialize


@stored_result
def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan how many times each document is sampled and where it appears in the training order.

    `schedules` maps each `source` to a `schedule`: its weights at two or more evenly spaced points
    from the start to the end of training, linearly interpolated. The budget is `budget_share` of the
    total corpus size, allocated to sources in proportion to the integrals of their schedules. Each
    source is capped at `max_epochs` times its size, and the excess is redistributed the same way.

    Each source's documents are shuffled by `seed` and concatenated, repeating for each epoch. A
    document is sampled if its midpoint falls within the source's target, so the target is missed by
    at most half a document. It is scheduled when the source's cumulative demand reaches that
    midpoint, and its position is the cumulative demand of all sources at that time.

    Returns one row per input row with `doc_id`, `source`, `size` (word count by default),
    `source_size`, `target`, `taken`, the `positions` of its samples, and the join `key` used by
    `apply_training_order`.

    A null source is treated like any other. Documents with no size or schedule are never sampled.
    Rows with the same id, source and text are sampled together, and other columns are ignored.
    """
    size = F.size(split_on_whitespace(text_or_empty())) if size is None else size
    doc_sizes = docs.select(
        _row_key().alias("key"),
        "doc_id",
        "source",
        greatest(size, lit(0)).alias("size"),
    )
    distinct_docs = materialize(
        doc_sizes.groupBy("key", "doc_id", "source")
        .agg(F.max("size").cast("long").alias("size"), count("*").alias("twins"))
        .withColumns(
            {"length": col("size") * col("twins"), "source_key": digest("source")}
        )
    )
    sources, total_rates = _compute_source_demands(
        distinct_docs, schedules, budget_share, max_epochs
    )
    random_order = [xxhash64("key", lit(seed)), "key"]
    offsets = materialize(
        with_prefix_sums(
            distinct_docs, random_order, {"before": col("length")}, ["source_key"]
        )
    )

    first_midpoint = col("before") + col("length") / 2
    midpoints = array(
        *(first_midpoint + epoch * col("source_size") for epoch in range(max_epochs))
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    return (
        join_lookup(offsets, sources, "source_key", "key")
        .withColumn(
            "positions",
            transform(
                sampled, lambda midpoint: _interpolate_position(midpoint, total_rates)
            ),
        )
        .withColumns({"taken": col("size") * F.size("positions")})
        .withColumn("twin", explode(sequence(lit(1), "twins")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            "positions",
            "key",
        )
    )


def apply_training_order(
    docs: DataFrame, plan: DataFrame, annotate: bool = True
) -> DataFrame:
    """Return each row once per sample in the plan, range-partitioned and sorted by position.

    If `annotate` is true, add each sample's `epoch` and `position` as columns.
    """
    sampled_plan = materialize(
        plan.where("taken > 0").select("key", "positions").distinct()
    )
    samples = packed(docs, key=_row_key()).join(broadcast_if_small(sampled_plan), "key")
    samples = samples.select(
        "row", "key", posexplode("positions").alias("epoch", "position")
    )
    extra_columns = {name: col(name) for name in ("epoch", "position") if annotate}
    return unpack_rows(samples.orderBy("position", "key", "epoch"), **extra_columns)


def _row_key() -> Column:
    return digest("doc_id", "source", "text")


def _compute_source_demands(
    distinct_docs: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, list[float]]:
    """Return each source's `target`, `rates` and cumulative `demand`, and the total rate per schedule point."""
    schedules = schedules.select(
        digest("source").alias("source_key"), col("schedule").cast("array<double>")
    )
    schedules = materialize(schedules.distinct())
    n_points = _count_schedule_points(schedules)
    weights = [coalesce(col("schedule")[i], lit(0.0)) for i in range(n_points)]
    sources = materialize(
        distinct_docs.groupBy("source_key")
        .agg(F.sum("length").alias("source_size"))
        .join(schedules, "source_key", "left")
        .withColumn("weight", _cumulative_integrals(weights)[-1])
    )
    max_size = max_epochs * col("source_size")
    target = least(
        max_size.cast("double"),
        col("weight") * _solve_budget_scale(sources, max_size, budget_share),
    )
    rates = [
        weight * coalesce(try_divide(target, "weight"), lit(0.0)) for weight in weights
    ]
    demands = sources.select(
        "source_key",
        "source_size",
        target.alias("target"),
        array(*rates).alias("rates"),
        array(*_cumulative_integrals(rates)).alias("demand"),
    )
    return demands, [
        total or 0.0 for total in sources.agg(*map(_deterministic_sum, rates)).first()
    ]


def _count_schedule_points(schedules: DataFrame) -> int:
    is_valid = forall(
        "schedule", lambda w: w.isNotNull() & (w >= 0) & (w < float("inf"))
    )
    length = when(is_valid, F.size("schedule")).otherwise(0)
    min_length, max_length, n_duplicate_keys = schedules.agg(
        F.min(length), F.max(length), count("*") - count_distinct("source_key")
    ).first()
    if min_length != max_length or min_length in (0, 1) or n_duplicate_keys:
        raise ValueError(
            "each source takes one schedule; all need equally many weights, two or more, none negative"
        )
    return max_length or 2


def _solve_budget_scale(
    sources: DataFrame, max_size: Column, budget_share: float
) -> float:
    """Solve for the size per unit of weight that meets the budget, with each source capped at `max_size`."""
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("weight") * scale >= max_size
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_size).otherwise(0)),
            _deterministic_sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return scale
        scale = (budget_share * total_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and reproducible across runs."""
    return F.sum(values.cast("decimal(36,18)")).cast("double")


def _cumulative_integrals(rates: list[Column]) -> list[Column]:
    """Return the cumulative trapezoidal integral of `rates` at each point, assuming unit spacing."""
    return list(accumulate(((a + b) / 2 for a, b in pairwise(rates)), initial=lit(0.0)))


def _interpolate_position(offset: Column, total_rates: list[float]) -> Column:
    """Return the cumulative demand of all sources at the time this source's demand reaches `offset`."""
    rates, demand = col("rates"), col("demand")
    all_rates = lit(total_rates)
    all_demand = array(*_cumulative_integrals([lit(r) for r in total_rates]))

    def interpolate_segment(segment: Column) -> Column:
        remaining = offset - demand[segment]
        rate = rates[segment]
        slope = rates[segment + 1] - rates[segment]
        # Solve rate * t + slope * t**2 / 2 = remaining, in a form that is also valid when the slope is zero.
        root = try_divide(
            2 * remaining,
            rate + sqrt(greatest(rate * rate + 2 * slope * remaining, lit(0.0))),
        )
        time = coalesce(root, lit(0.0))
        all_slope = all_rates[segment + 1] - all_rates[segment]
        return F.round(
            all_demand[segment] + time * (all_rates[segment] + time * all_slope / 2)
        ).cast("long")

    n_points_reached = F.size(
        F.filter(demand, lambda point_demand: point_demand <= offset)
    )
    return evaluate_once(
        least(n_points_reached, lit(len(total_rates) - 1)) - 1, interpolate_segment
    )
