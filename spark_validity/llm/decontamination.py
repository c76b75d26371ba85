"""Finding benchmark items in training text with spaced seeds.

A spaced seed is a mask over a few consecutive words.  Only the words under its
ones are hashed; those under its zeros may differ.  Test items and documents
are hashed with the same masks and joined on the hash.  Every hit brings the
hashes of all words under the mask's span from both sides, so the words that
really agree around it are known without reading a text again.  Hits belong
together only if they lie in line: at the same distance between document and item,
give or take a few words put in or left out.  A document holds an item if the words
that agree in one place cover more than half of the item.

Items shorter than a mask are hashed whole and looked up among all runs of as
many words, so every word has to agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_validity.llm.staging import words

#: 1: the word counts, 0: any word.
MASKS = ("111011011", "110110111", "101110111")
#: Largest number of words in all items together for which their hashes are broadcast.
BROADCAST_WORDS = 500_000
#: Words that may be put in or left out between two hits of one place.
SHIFTED = 3


def _windows(rows: DataFrame, text: str, span: int, keep: list[str], at: str) -> DataFrame:
    """A row per window of ``span`` words with their hashes ``_w0``...; shorter texts give one window padded with nulls."""
    hashed = rows.select(*keep, F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)).alias("_words"))
    count = F.greatest(F.size("_words") - span + 1, F.least(F.size("_words"), F.lit(1)))
    shifted = F.arrays_zip(*[F.slice("_words", F.lit(i + 1), count).alias(f"_w{i}") for i in range(span)])
    return hashed.select(*keep, F.posexplode(shifted).alias(at, "_w")).select(*keep, at, "_w.*")


def _seed(mask: str, number: int) -> Column:
    return F.xxhash64(F.lit(number), *[F.col(f"_w{i}") for i, bit in enumerate(mask) if bit == "1"])


def _runs(length: int) -> Column:
    """Hashes of all runs of ``length`` words."""
    starts = F.sequence(F.lit(1), F.size("_words") - length + 1)
    hashes = F.transform(starts, lambda at: F.xxhash64(F.lit(length), F.slice("_words", at, length)))
    return F.when(F.size("_words") >= length, hashes).otherwise(F.array().cast("array<bigint>"))


def _short_hits(docs: DataFrame, items: DataFrame, lengths: list[int], small: bool) -> DataFrame:
    """Rows (_doc, _item, _size, _line, _item_at, _bits) of the items of these lengths that documents hold word for word."""
    hashed = F.transform(words(F.lower("_text")), lambda w: F.xxhash64(w)).alias("_words")
    whole = items.filter(F.col("_size").isin(lengths)).select("_item", "_size", hashed)
    whole = whole.select("_item", "_size", F.xxhash64("_size", "_words").alias("_run"))
    runs = docs.select("_doc", hashed).select("_doc", F.explode(F.array_distinct(F.concat(*[_runs(n) for n in lengths]))).alias("_run"))
    return runs.join(F.broadcast(whole) if small else whole, "_run").select(
        "_doc", "_item", "_size", F.lit(0).alias("_line"), F.lit(0).alias("_item_at"), F.expr("shiftleft(1, _size) - 1").alias("_bits")
    )


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
    masks: tuple[str, ...] = MASKS,
    least_cover: float = 0.5,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """One row per document and item that it holds: key, item key, matched_words, item_words, cover.

    ``cover`` is the share of the item's words that agree with the document's in the
    place that agrees most; rows with more than ``least_cover`` are returned.  Items with
    fewer words than a mask are found wherever all their words follow each other,
    so an item of one common word is found in very many documents.
    Null and empty texts match nothing.  Items that repeat count each for itself.
    """
    span = len(masks[0])
    if any(len(m) != span for m in masks):
        raise ValueError("all masks need the same length")
    left = items.select(F.col(item_key).alias("_item"), F.col(item_text).alias("_text"))
    sizes = left.withColumn("_size", F.size(words(F.col("_text"))))
    seeds = _windows(sizes, "_text", span, ["_item", "_size"], "_item_at").withColumn(
        "_seed", F.explode(F.array(*[_seed(m, i) for i, m in enumerate(masks)]))
    ).withColumnsRenamed({f"_w{i}": f"_i{i}" for i in range(span)})
    total, lengths = sizes.agg(F.sum("_size"), F.collect_set(F.when(F.col("_size").between(1, span - 1), F.col("_size")))).first()
    small = (total or 0) <= broadcast_words
    if small:
        seeds = F.broadcast(seeds)
    right = docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text"))
    tested = _windows(right, "_text", span, ["_doc"], "_doc_at").withColumn(
        "_seed", F.explode(F.array(*[_seed(m, i) for i, m in enumerate(masks)]))
    )
    agree = [F.when(F.col(f"_w{i}") == F.col(f"_i{i}"), F.shiftleft(F.lit(1), i)).otherwise(0) for i in range(span)]
    # per line and word of the item what agrees at any hit, then all words along neighbouring lines
    hits = tested.join(seeds, "_seed").select(
        "_doc", "_item", "_size", (F.col("_doc_at") - F.col("_item_at")).alias("_line"), "_item_at", reduce(lambda a, b: a.bitwiseOR(b), agree).alias("_bits")
    )
    if lengths:
        hits = hits.union(_short_hits(right, sizes, sorted(lengths), small))
    places = hits.groupBy("_doc", "_item", "_size", "_line", "_item_at").agg(F.bit_or("_bits").alias("_bits"))
    matched = F.explode(F.expr(f"filter(transform(sequence(0, {span - 1}), i -> if(getbit(_bits, i) = 1, _item_at + i, null)), x -> x is not null)"))
    lines = Window.partitionBy("_doc", "_item").orderBy("_line")
    apart = F.when(F.col("_line") - F.lag("_line").over(lines) > SHIFTED, 1).otherwise(0)
    return (
        places.select("_doc", "_item", "_size", "_line", matched.alias("_word"))
        .distinct()
        .withColumn("_apart", apart)
        .withColumn("_place", F.sum("_apart").over(lines))
        .groupBy("_doc", "_item", "_size", "_place")
        .agg(F.count_distinct("_word").alias("matched_words"))
        .groupBy("_doc", "_item", "_size")
        .agg(F.max("matched_words").alias("matched_words"))
        .withColumn("cover", F.col("matched_words") / F.col("_size"))
        .filter(F.col("cover") > least_cover)
        .select(
            F.col("_doc").alias(key), F.col("_item").alias(item_key), "matched_words", F.col("_size").alias("item_words"), "cover"
        )
    )
