"""Curriculum-based data mixing, with source weights that change over the course of training.

A schedule has rows ``(source, progress, weight)``, with progress from 0 to 1. Weights are linearly
interpolated between these knots and constant before the first and after the last. The area under a
source's weight curve determines its share of the budget, and the area up to a given progress is its
cumulative demand. Each source's documents are concatenated in a deterministic shuffled order that
repeats every epoch. A document's position is the progress at which cumulative demand reaches its
midpoint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.rows import lot
from salescast.llm.running import band_totals, with_exclusive_running_totals
from salescast.operators.ordering import with_row_index
from salescast.sources.workspace import materialize

# Weights at the start and the end of training. They average 3, 1 and 2, and always sum to 6.
RAMPS = ((4.0, 2.0), (0.5, 1.5), (1.5, 2.5))

OUTPUT_COLUMNS = ("size", "source_size", "target", "copies", "epoch", "position")

_BANDS_PER_PARTITION = 8


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def build_round_robin_schedule(
    docs: DataFrame, ramps: tuple[tuple[float, float], ...] = RAMPS
) -> DataFrame:
    """Build a schedule assigning ramps round-robin to sources in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    )
    ranked, _ = with_row_index(sources, ["unnamed", "source"], "rank")
    ramp = F.get(
        F.lit([list(map(float, weights)) for weights in ramps]),
        F.col("rank") % len(ramps),
    )
    return ranked.select("source", F.posexplode(ramp).alias("progress", "weight"))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to use as a null-safe join key."""
    return F.struct("source").alias("key")


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's weight-curve ``area`` and contributing segments (``stretches``)."""
    progress = F.col("progress").cast("double")
    weight = F.col("weight").cast("double")
    is_valid = progress.between(0, 1) & (weight >= 0) & (weight < float("inf"))
    if not schedule.filter(~is_valid.eqNullSafe(True)).isEmpty():
        raise ValueError(
            "A schedule needs progress from 0 to 1 and finite weights of 0 or more."
        )

    sorted_knots = F.sort_array(
        F.collect_list(F.struct(progress.alias("start"), weight.alias("weight")))
    )
    start_knot = F.element_at("knots", 1).withField("start", F.lit(0.0))
    end_knot = F.element_at("knots", -1).withField("start", F.lit(1.0))
    knots = (
        schedule.groupBy(_source_key())
        .agg(sorted_knots.alias("knots"))
        .select(
            "key", F.inline(F.concat(F.array(start_knot), "knots", F.array(end_knot)))
        )
    )
    knot_window = Window.partitionBy("key").orderBy("start", "weight")
    preceding_window = knot_window.rowsBetween(Window.unboundedPreceding, -1)
    progress_delta = F.lead("start").over(knot_window) - F.col("start")
    weight_delta = F.lead("weight").over(knot_window) - F.col("weight")
    segments = (
        knots.withColumn("slope", F.try_divide(weight_delta, progress_delta))
        .withColumn("area", (F.col("weight") + weight_delta / 2) * progress_delta)
        .filter(F.col("area") > 0)
        .withColumn(
            "area_before", F.coalesce(F.sum("area").over(preceding_window), F.lit(0.0))
        )
    )
    segment = F.struct("area_before", "start", "weight", "slope")
    return segments.groupBy("key").agg(
        F.sum("area").alias("area"),
        F.sort_array(F.collect_list(segment)).alias("stretches"),
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget in proportion to area, redistributing any excess over a source's cap."""
    cap = F.col("source_size") * float(max_epochs)
    budget_per_area = 0.0
    while True:
        is_capped = cap <= F.col("area") * budget_per_area
        total_size, capped_size, uncapped_area = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("area"))),
        ).first()
        next_budget_per_area = (
            (total_size * budget_share - (capped_size or 0)) / uncapped_area
            if uncapped_area
            else 0
        )
        if next_budget_per_area <= budget_per_area:
            return sources.withColumn(
                "target", F.least(cap, F.col("area") * budget_per_area)
            )
        budget_per_area = next_budget_per_area


def _solve_progress_for_area(area: Column, segment: Column) -> Column:
    """Solve for the progress at which the area under the weight curve reaches ``area``."""
    remaining_area = area - segment["area_before"]
    weight = segment["weight"]
    end_weight = F.sqrt(
        F.greatest(weight * weight + 2 * segment["slope"] * remaining_area, F.lit(0.0))
    )
    return segment["start"] + F.coalesce(
        F.try_divide(2 * remaining_area, weight + end_weight), F.lit(0.0)
    )


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    size: Column | None = None,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Return one row per sampled document copy, range-sorted by training ``position``.

    The budget is ``budget_share`` times the total size, measured in words unless ``size`` is given.
    Each source's ``target`` is capped at ``max_epochs`` times its ``source_size``. Documents are
    never split, so a source deviates from its target by at most half its largest document.
    ``copies`` is the number of times a document is sampled and ``epoch`` indexes them from 0.

    Null is treated as a regular source, and duplicate rows as separate documents. Documents of zero
    size (null or blank text) or from a source with no weight are not sampled. ``keep_unused``
    appends one row per unsampled document, with null epoch and position. Ties in position are
    broken by source and id. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    num_bands = _BANDS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    doc_size = word_count(F.col("text")) if size is None else F.greatest(size, F.lit(0))
    with_sizes = docs.select(
        F.struct("*").alias("row"),
        _source_key(),
        "doc_id",
        doc_size.cast("bigint").alias("size"),
    )
    with_sort_key = with_sizes.withColumn("lot", lot(F.lit(seed), "doc_id"))
    banded = with_sort_key.withColumn("band", F.floor(F.col("lot") * num_bands))

    totals = materialize(band_totals(banded, "key", ["size"]))
    source_sizes = totals.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(_integrate_schedule(schedule), "key", "left").fillna(
            0, "area"
        )
    )
    targets = _with_targets(sources, budget_share, max_epochs)
    with_offsets = with_exclusive_running_totals(
        banded,
        totals.join(targets, "key"),
        "key",
        ["lot", "doc_id", "size"],
        {"offset": "size"},
    )

    midpoint = F.col("offset") + F.col("size") / 2
    is_sampled = (F.col("size") > 0) & (midpoint < F.col("target"))
    copies = F.when(
        is_sampled, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    ).otherwise(0)
    cumulative_size = F.col("epoch") * F.col("source_size") + midpoint
    started_segments = F.filter(
        "stretches", lambda segment: segment["area_before"] <= F.col("demand")
    )
    with_positions = (
        with_offsets.withColumn("copies", copies)
        .withColumn(
            "epoch",
            F.explode_outer(F.when(is_sampled, F.sequence(F.lit(0), copies - 1))),
        )
        .withColumn("demand", F.try_divide(cumulative_size, "target") * F.col("area"))
        .withColumn("stretch", F.try_element_at(started_segments, F.lit(-1)))
        .withColumn(
            "position", _solve_progress_for_area(F.col("demand"), F.col("stretch"))
        )
    )
    result = with_positions if keep_unused else with_positions.filter(is_sampled)
    input_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in OUTPUT_COLUMNS
    ]
    return result.orderBy(F.asc_nulls_last("position"), "key", "doc_id").select(
        *input_cols, *OUTPUT_COLUMNS
    )
