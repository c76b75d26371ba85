"""Near-duplicate documents by one-permutation MinHash.

1. One hash per word shingle, computed once.  Its top bits pick a bin, and each
   bin keeps its smallest hash.  An empty bin borrows from the first filled one
   in an order of its own (optimal densification).
2. Documents with equal shingle sets become one class; its smallest document
   stands for it from here on.
3. Four bins make a band.  Documents that agree on a band form a bucket, and
   each bucket gives a star: its centre, the member with the most common bands,
   is linked with every other member, so a bucket of n documents gives n - 1
   pairs.
4. Every pair is confirmed on the full shingle sets.
5. A star can miss a link between two members that are both far from its centre.
   So buckets whose members lie in different components are split at random
   into groups of a few members, which are compared with each other.  That
   compares buckets up to the size of a group in full, once; larger ones are
   split again until a split finds no new link, so that few links are left.
6. An exact join finds those.  Shingles are put in one order for all sets, rare
   ones first.  Two sets that overlap enough share a shingle near the start of
   both, and the first one they share leaves enough of both behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_validity.llm.components import connected_components
from spark_validity.llm.staging import stored
from spark_validity.llm.text_hashes import WORD_FACTOR, RollingSums, mix, text_blocks, word_hashes

SHINGLE_WORDS = 5
BINS = 128
BAND_BINS = 4
#: Members that are compared with each other when a bucket is split.
SPLIT_SIZE = 8
#: Shingles are counted by their top bits, so that the counts fit into memory for any number of shingles.
COUNT_BITS = 20


def shingle_sets(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Per block of rows the sorted distinct shingle hashes of each text; none for a text without words."""
    for rows, data, offsets in text_blocks(batches, text):
        hashes, first = word_hashes(data, offsets, lower=True)
        sums = RollingSums(hashes, WORD_FACTOR)
        sets = []
        starts = np.arange(len(hashes))
        full = sums.of(starts[: max(0, len(hashes) - SHINGLE_WORDS + 1)], starts[SHINGLE_WORDS - 1 :] + 1)
        for begin, end in zip(first[:-1], first[1:], strict=True):
            if end - begin >= SHINGLE_WORDS:
                sets.append(np.unique(full[begin : end - SHINGLE_WORDS + 1]))
            else:
                sets.append(sums.of(np.array([begin]), np.array([end])) if end > begin else np.zeros(0, np.uint64))
        yield rows, sets


def _borrowing_orders() -> np.ndarray:
    """For each bin all bins in the order in which it looks for a value, itself first."""
    random = np.random.default_rng(20_240_229)
    orders = np.array([random.permutation(BINS) for _ in range(BINS)])
    return np.array([[i, *row[row != i]] for i, row in enumerate(orders)])


def band_hashes(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Hashes of the bands of one set, given as sorted distinct 64-bit hashes."""
    bits = BINS.bit_length() - 1
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - bits)
    at = np.minimum(np.searchsorted(shingles, edges), len(shingles) - 1)
    smallest = shingles[at]
    filled = (smallest >> np.uint64(64 - bits)) == np.arange(BINS, dtype=np.uint64)
    if not filled.all():
        smallest = smallest[orders[np.arange(BINS), filled[orders].argmax(axis=1)]]
    bands = smallest.reshape(-1, BAND_BINS)
    total = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for i in range(BAND_BINS):
        total = mix(total + bands[:, i])
    return total


def signatures(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Rows (key, n_shingles, set_a, set_b, bands): two hashes that tell sets apart, and the band hashes."""

    def signed(batches):
        orders = _borrowing_orders()
        for rows, sets in shingle_sets(batches, "text"):
            bands = [band_hashes(s, orders).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix(s + WORD_FACTOR).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["key", "n_shingles", "set_a", "set_b", "bands"],
            )

    narrow = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return narrow.mapInArrow(signed, "key long, n_shingles long, set_a long, set_b long, bands array<long>")


def _full_sets(texts: DataFrame) -> DataFrame:
    """Rows (key, shingles) with the full shingle sets."""

    def made(batches):
        for rows, sets in shingle_sets(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["key", "shingles"]
            )

    return texts.mapInArrow(made, "key long, shingles array<long>")


def _buckets(classes: DataFrame) -> DataFrame:
    """Rows (bucket, key, size, members, centre, centre_size) of the buckets with several members.

    The centre is the member whose bands are the most common ones.  Copies that
    each differ from one original in other places are far from each other, but
    near the original, and all its bands are common among them.
    """
    banded = classes.select("key", "size", F.explode("bands").alias("bucket"))
    counts = banded.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = stored(banded.join(counts, "bucket"), "shared-bands")
    common = shared.groupBy("key").agg(F.sum("members").alias("common"))
    rank = F.struct("common", (-F.col("key")).alias("first"), "size")
    centres = shared.join(common, "key").groupBy("bucket").agg(F.max(rank).alias("centre"))
    return shared.join(centres, "bucket").select(
        "bucket", "key", "size", "members", (-F.col("centre.first")).alias("centre"), F.col("centre.size").alias("centre_size")
    )


def _can_link(size_a: str, size_b: str, percent: int) -> Column:
    return F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .select("a", "b", shared.alias("shared"), (F.size("_a") + F.size("_b")).alias("both"))
        .filter(F.col("shared") * 100 >= (F.col("both") - F.col("shared")) * percent)
        .select("a", "b")
    )


def _mixed(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of the buckets whose members lie in different components, with the component."""
    placed = buckets.join(components, F.col("key") == F.col("node"), "left").select(
        "bucket", "key", "size", "members", F.coalesce("component", "key").alias("component")
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return placed.join(mixed.select("bucket"), "bucket")


def _split_pairs(mixed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Distinct pairs from different components that a random split puts into one group."""
    group = F.pmod(F.xxhash64("key", "bucket", F.lit(turn)), F.ceil(F.col("members") / SPLIT_SIZE))
    grouped = mixed.select("bucket", group.alias("part"), "key", "size", "component")
    other = grouped.withColumnsRenamed({"key": "b", "size": "size_b", "component": "component_b"})
    return (
        grouped.join(other, ["bucket", "part"])
        .filter((F.col("key") < F.col("b")) & (F.col("component") != F.col("component_b")) & _can_link("size", "size_b", percent))
        .select(F.col("key").alias("a"), "b")
        .distinct()
    )


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Key, component and shingles of each row."""
    for batch in batches:
        lists = batch.column(2)
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        for key, component, begin, end in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), ends[:-1], ends[1:], strict=True):
            yield key, component, values[begin:end]


def _shared_counts(members: DataFrame) -> np.ndarray:
    """By top bits, how many sets have such shingles; 0 if all these sets lie in one component."""

    def counted(batches):
        total = np.zeros(1 << COUNT_BITS, np.int64)
        low, high = np.full(len(total), np.iinfo(np.int64).max), np.full(len(total), np.iinfo(np.int64).min)
        for _, component, shingles in _members(batches):
            at = _places(shingles)
            total[at] += 1
            low[at] = np.minimum(low[at], component)
            high[at] = np.maximum(high[at], component)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, total[at], low[at], high[at])], ["place", "n", "low", "high"])

    found = members.mapInArrow(counted, "place long, n long, low long, high long").groupBy("place")
    found = found.agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high")
    table = found.select("place", "n").toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[table["place"].to_numpy()] = table["n"].to_numpy()
    return counts


def _exact_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs from different components, among them all that overlap enough; ``members`` has key, component, shingles."""
    counts = members.sparkSession.sparkContext.broadcast(_shared_counts(members))

    def first_ones(batches):
        for key, component, shingles in _members(batches):
            n, size = counts.value[_places(shingles)], len(shingles)
            # a partner shares at least ``percent`` of this set, and more if it is no smaller
            least, least_of_smaller = -(-percent * size // 100), -(-2 * percent * size // (100 + percent))
            order = np.lexsort((shingles, n))[: size - least + 1]
            at = np.flatnonzero(n[order])
            same = [pa.array(np.full(len(at), x, np.int64)) for x in (key, size, component)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[order[at]]), *same, pa.array(size - at), pa.array(at <= size - least_of_smaller)],
                ["shingle", "key", "size", "component", "rest", "as_smaller"],
            )

    found = members.mapInArrow(first_ones, "shingle long, key long, size long, component long, rest long, as_smaller boolean")
    larger = found.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("key", "size", "component", "rest")])
    return (
        found.filter("as_smaller")
        .join(larger, "shingle")
        .filter(F.struct("size", "key") < F.struct("size_b", "key_b"))
        .filter(F.col("component") != F.col("component_b"))
        .filter(F.least("rest", "rest_b") * (100 + percent) >= (F.col("size") + F.col("size_b")) * percent)
        .select(F.col("key").alias("a"), F.col("key_b").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 75) -> DataFrame:
    """One row per document: key, n_shingles, component.

    Two documents are linked if their sets of distinct five-word shingles share
    at least ``percent`` percent of what they hold together; ``component`` is the
    smallest key that links reach.  A text with fewer than five words is one
    shingle; a null text or one without words has none and is linked with
    nothing.  Keys must be whole numbers and unique.
    """
    signed = stored(signatures(docs, text, key), "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored(
        signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("key").alias("class"), F.first("bands").alias("bands")), "classes"
    )
    buckets = stored(_buckets(classes.select(F.col("class").alias("key"), F.col("n_shingles").alias("size"), "bands")), "buckets")
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sets = stored(_full_sets(texts.join(buckets.select("key").distinct(), "key", "left_semi")), "shingle-sets")

    stars = buckets.filter((F.col("key") != F.col("centre")) & _can_link("size", "centre_size", percent))
    links = stored(_confirmed(stars.select(F.col("centre").alias("a"), F.col("key").alias("b")).distinct(), sets, percent), "confirmed")
    components = connected_components(links)
    turn, more = 0, True
    while more:
        turn += 1
        found = stored(_confirmed(_split_pairs(_mixed(buckets, components), turn, percent), sets, percent), "confirmed")
        more = not found.isEmpty()
        if more:
            links = links.union(found)
            components = connected_components(links)
        if turn == 1:
            buckets = buckets.filter(F.col("members") > SPLIT_SIZE)
    left = stored(_mixed(buckets, components).select("key", "component").distinct(), "left")
    if not left.isEmpty():
        members = sets.join(left, "key").select("key", "component", "shingles")
        found = stored(_confirmed(_exact_pairs(members, percent), sets, percent), "confirmed")
        if not found.isEmpty():
            components = connected_components(links.union(found))

    member_of = classes.join(components, F.col("class") == F.col("node"), "left").select(
        *[F.col(c).alias(f"_{c}") for c in same], F.coalesce("component", "class").alias("component")
    )
    return signed.join(member_of, [F.col(c) == F.col(f"_{c}") for c in same], "left").select(
        "key", "n_shingles", F.coalesce("component", "key").alias("component")
    )
