"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of copies in the mix.  Among
all rates that give each source its target number of tokens, entropy balancing
picks those closest to one copy each.  With at most ``most`` copies a document
the solution is an exponential tilt that levels off:

    rate = most / (1 + (most - 1) * exp(-tilt * size / scale))

There is one ``tilt`` per source, found by Newton's method on the convex dual.
Documents of equal size in one source share a rate, so the iterations run on
counts per (source, size), not on documents.  Rounding goes through the
documents of a source in order of size and hands out a copy whenever the sum of
rates passes a whole number, so a source misses its target by less than its
longest document.  Then, a few times, the document whose size is nearest to
what is missing or over gets one copy more or less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_validity.llm.staging import stored, words

#: Rows numbered together when documents of one source and size are ranked.
RANK_GROUP = 500
#: How often one document per source is changed after rounding.
CORRECTIONS = 3


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.size(words(text)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources weigh ``weights`` in turn, by code point with null last, and share
    the sum of all sizes.  A target stops at ``most`` times its source's size;
    what is over goes to the others by weight.  A source is full if the share
    per weight at its own limit is too large for the sources after it, so one
    ordered pass over the sources finds the level that fills the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn(
        "_weight", F.element_at(turn, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("_full_at", most * F.col("source_size") / F.col("_weight"))
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = weighed.withColumn("_level", left / weight_left)
    first_open = F.min(F.when(F.col("_level") < F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)
    share = F.coalesce(first_open["_level"] * F.col("_weight"), F.lit(float("inf")))
    return level.withColumn("target", F.least(share, most * F.col("source_size"))).select(
        "source", "source_size", "target"
    )


def _rate(most: float) -> Column:
    return most / (1 + (most - 1) * F.exp(-F.col("_tilt") * F.col("_z")))


def balanced_rates(counts: DataFrame, most: float = 3.0, iterations: int = 60, tolerance: float = 1e-7) -> DataFrame:
    """Adds ``rate`` to rows of (source, size, n, source_size, target).

    Each iteration is one aggregate over ``counts`` per source.  A Newton step
    that leaves the bracket known to hold the solution is replaced by halving
    the bracket, so sources whose targets lie near their limits settle as well.
    Sources at their limit have rate ``most``; sources without words rate 1.
    """
    scaled = stored(
        counts.withColumn("_z", F.col("size") * F.col("n").cast("double"))
        .withColumn(
            "_z", F.col("size") / (F.sum(F.col("size") * F.col("_z")).over(Window.partitionBy("source")) / F.col("source_size"))
        )
        .withColumn("_full", F.col("target") >= most * F.col("source_size") * (1 - 1e-12)),
        "mix-sizes",
    )
    tilts = stored(
        scaled.filter((F.col("source_size") > 0) & ~F.col("_full")).groupBy("source").agg(
            F.first("target").alias("target"),
            F.lit(0.0).alias("_tilt"),
            F.lit(-1e9).alias("_low"),
            F.lit(1e9).alias("_high"),
            F.lit(False).alias("_done"),
        ),
        "mix-tilts",
    )
    open_sizes = scaled.filter("size > 0").select("source", "size", "n", "_z")
    for _ in range(iterations):
        rate = _rate(most)
        moments = (
            open_sizes.join(tilts, open_sizes["source"].eqNullSafe(tilts["source"]))
            .select(tilts["source"], "target", "_tilt", "_low", "_high", "size", "n", "_z")
            .groupBy("source", "target", "_tilt", "_low", "_high")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("_got"),
                F.sum(F.col("n") * F.col("size") * F.col("_z") * rate * (1 - rate / most)).alias("_slope"),
            )
        )
        over = F.col("_got") > F.col("target")
        low, high = F.when(over, F.col("_low")).otherwise(F.col("_tilt")), F.when(over, F.col("_tilt")).otherwise(F.col("_high"))
        step = F.col("_tilt") - (F.col("_got") - F.col("target")) / F.greatest(F.col("_slope"), F.lit(1e-300))
        done = F.abs(F.col("_got") - F.col("target")) <= tolerance * F.col("target")
        tilts = stored(
            moments.withColumn("_l", low).withColumn("_h", high).withColumn("_next", step).select(
                "source",
                "target",
                F.when(done, F.col("_tilt"))
                .when((F.col("_next") > F.col("_l")) & (F.col("_next") < F.col("_h")), F.col("_next"))
                .otherwise((F.greatest("_l", F.col("_tilt") - 8) + F.least("_h", F.col("_tilt") + 8)) / 2)
                .alias("_tilt"),
                F.col("_l").alias("_low"),
                F.col("_h").alias("_high"),
                done.alias("_done"),
            ),
            "mix-tilts",
        )
        if tilts.filter("not _done").isEmpty():
            break
    # sums of doubles differ in their last digits between runs; rounding hides that
    found = tilts.select(F.col("source").alias("_source"), F.round("_tilt", 6).alias("_tilt"))
    return (
        scaled.join(found, scaled["source"].eqNullSafe(F.col("_source")), "left")
        .withColumn("rate", F.when(F.col("_full"), most).otherwise(F.coalesce(_rate(most), F.lit(1.0))))
        .select("source", "size", "n", "source_size", "target", "rate")
    )


def mix_copies(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
) -> DataFrame:
    """One row per document: key, size, source_size, target and whole ``copies`` (0 to ``most``).

    Null texts count as empty, a null source is a source of its own, documents
    without words get the rate 1, and an empty table gives an empty result.
    Only ``key``, ``text`` and ``source`` are read, whatever other columns hold.
    """
    sized = stored(
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "mix-words"
    )
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, float(most)).withColumnRenamed("source", "_source")
    rates = balanced_rates(
        counts.join(targets, counts["source"].eqNullSafe(F.col("_source"))).drop("_source"), float(most)
    )
    # rates in millionths, so that their running sums are exact
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    steps = stored(
        rates.withColumn("_rate", F.round(F.col("rate") * 1_000_000).cast("long")).withColumn(
            "_before", F.coalesce(F.sum(F.col("_rate") * F.col("n")).over(smaller), F.lit(0))
        ),
        "mix-rates",
    ).withColumnsRenamed({"source": "_source", "size": "_size"})
    dealt = sized.join(steps, sized["source"].eqNullSafe(F.col("_source")) & (sized["size"] == F.col("_size"))).withColumn(
        "_group", F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / RANK_GROUP))
    )
    alike = ["source", "size"]
    earlier = Window.partitionBy(*alike).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = (
        dealt.groupBy(*alike, "_group")
        .agg(F.count("*").alias("_in_group"))
        .withColumn("_ahead", F.coalesce(F.sum("_in_group").over(earlier), F.lit(0)))
        .select(F.col("source").alias("_s"), F.col("size").alias("_z"), F.col("_group").alias("_g"), "_ahead")
    )
    in_group = Window.partitionBy(*alike, "_group").orderBy(F.xxhash64("key"), "key")
    ranked = dealt.withColumn("_rank", F.row_number().over(in_group)).join(
        groups, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z")) & (F.col("_group") == F.col("_g"))
    )
    upto = F.col("_before") + (F.col("_ahead") + F.col("_rank")) * F.col("_rate")
    million = F.lit(1_000_000)
    copies = F.floor(upto / million) - F.floor((upto - F.col("_rate")) / million)
    mixed = stored(ranked.select("key", "size", "source_size", "target", "source", copies.cast("long").alias("copies")), "mix")
    for _ in range(CORRECTIONS):
        mixed = _corrected(mixed, most)
    return mixed


def _corrected(mixed: DataFrame, most: int) -> DataFrame:
    """Gives or takes one copy of one document per source, if that brings the source nearer to its target."""
    gaps = mixed.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("_gap"))
    gaps = gaps.withColumnRenamed("source", "_source")
    with_gap = mixed.join(gaps, mixed["source"].eqNullSafe(F.col("_source")))
    missing = F.col("_gap") > 0
    left_over = F.abs(F.abs("_gap") - F.col("size"))
    chosen = (
        with_gap.filter((missing & (F.col("copies") < most)) | (~missing & (F.col("copies") > 0)))
        .filter(left_over < F.abs("_gap"))
        .groupBy("_source")
        .agg(F.min(F.struct(left_over.alias("left"), "key", F.when(missing, 1).otherwise(-1).alias("change"))).alias("_best"))
        .select(F.col("_source").alias("_of"), F.col("_best.key").alias("_key"), F.col("_best.change").alias("_change"))
    )
    fits = mixed["source"].eqNullSafe(F.col("_of")) & (mixed["key"] == F.col("_key"))
    return stored(
        mixed.join(chosen, fits, "left").select(
            *[mixed[c] for c in mixed.columns if c != "copies"],
            (F.col("copies") + F.coalesce("_change", F.lit(0))).alias("copies"),
        ),
        "mix",
    )
