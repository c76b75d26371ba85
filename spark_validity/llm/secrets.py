"""Finding secrets in texts and telling copied examples from live credentials.

A text is scanned with one pattern per kind.  A value that many owners hold is
an example out of some manual; a value that few owners hold may still open a
door.  So the values found are counted over the whole corpus, by distinct
repositories and distinct owners, on hashes of the values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_validity.llm.staging import stored


@dataclass(frozen=True)
class SecretKind:
    """A pattern, the group that holds the secret value, and how long that value must be."""

    name: str
    pattern: str
    value_group: int
    shortest: int


#: Kinds in the order in which spans with the same start are listed.
KINDS = (
    SecretKind(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretKind("hex", r"[0-9a-f]{16,}", 0, 16),
    # a long token of mixed letters and digits: counts only where the corpus says that it is live
    SecretKind(
        "opaque",
        r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}",
        0,
        24,
    ),
)

SPAN = "struct<start:bigint,kind_no:int,kind:string,end:bigint,value:string>"


#: Items of a list that are walked at a time: what a walk has built is copied at each step, so long lists are cut.
STRETCH = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it: as the only item of a list."""
    return F.get(F.transform(F.array(value), use), 0)


def _stretches(items: Column) -> Column:
    """A list that is not empty as a list of its parts of ``STRETCH`` items."""

    def parts(whole: Column) -> Column:
        # item by item, since slice() copies the whole list for each part
        firsts = F.sequence(F.lit(0), F.size(whole) - 1, F.lit(STRETCH))
        return F.transform(firsts, lambda i: F.transform(F.sequence(i, F.least(i + STRETCH, F.size(whole)) - 1), lambda j: F.get(whole, j)))

    return _once(items, parts)


def spans_of(text: Column, kind_no: int, kind: SecretKind) -> Column:
    """Array of the spans of one kind: start and end in code points, end exclusive.

    The text between matches and the matches themselves take turns, so their
    lengths add up to the positions.
    """
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.split(text, kind.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.value_group)).alias("value"),
    )
    none = F.array().cast(f"array<{SPAN}>")

    def length(x: Column) -> Column:
        return (F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).cast("long")

    def step(acc: Column, x: Column) -> Column:
        end = acc["at"] + length(x)
        start = acc["at"] + F.length(x["gap"])
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), F.lit(kind.name).alias("kind"), end.alias("end"), x["value"].alias("value"))
        kept = F.when(F.length(x["value"]) >= kind.shortest, F.concat(acc["spans"], F.array(span).cast(f"array<{SPAN}>"))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    def walked(parts: Column) -> Column:
        zero = F.lit(0).cast("long")
        lengths = F.transform(parts, lambda part: F.aggregate(part, zero, lambda n, x: n + length(x)))
        begins = F.aggregate(lengths, F.array(zero), lambda acc, n: F.concat(acc, F.array(F.get(acc, F.size(acc) - 1) + n)))
        numbered = F.zip_with(parts, begins, lambda part, at: F.struct(part.alias("part"), at.alias("at")))
        # the last begin is the text's end and has no part
        return F.flatten(
            F.transform(
                F.filter(numbered, lambda x: x["part"].isNotNull()),
                lambda x: F.aggregate(x["part"], F.struct(x["at"].alias("at"), none.alias("spans")), step, lambda acc: acc["spans"]),
            )
        )

    return F.when(text.rlike(kind.pattern), _once(_stretches(found), walked)).otherwise(none)


def _meets(span: Column, others: Column) -> Column:
    """Whether ``span`` overlaps one of ``others``, which are in order and apart: found by halving steps."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(31))])
    before = F.aggregate(
        steps,
        F.lit(0).cast("long"),
        lambda at, step: F.when((at + step <= F.size(others)) & (F.get(others, (at + step - 1).cast("int"))["end"] <= span["start"]), at + step).otherwise(at),
    )
    return F.coalesce(F.get(others, before.cast("int"))["start"] < span["end"], F.lit(False))


def find_candidates(docs: DataFrame, text: str, repository: str, owner: str, kinds: tuple[SecretKind, ...] = KINDS) -> DataFrame:
    """Every span found in ``text``: (repository, owner, start, kind_no, kind, end, value).

    An opaque token that overlaps a span of another kind is left out.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        *[spans_of(whole, i, k).alias(k.name) for i, k in enumerate(kinds)],
    )
    base = [k.name for k in kinds if k.name != "opaque"]

    def alone(span: Column) -> Column:
        return ~reduce(or_, [_meets(span, F.col(k)) for k in base], F.lit(False))

    spans = F.concat(*[F.filter(k.name, alone) if k.name == "opaque" else F.col(k.name) for k in kinds])
    return found.select("repository", "owner", F.explode(spans).alias("span")).select("repository", "owner", "span.*")


def value_ownership(candidates: DataFrame) -> DataFrame:
    """Per value hash: in how many repositories and with how many owners it occurs.

    Equal (value, repository, owner) rows combine before they are shuffled, and
    each count is a sum over rows that are distinct already, so a value that is
    everywhere meets no single task.
    """
    hashed = F.sha2("value", 256).alias("value_hash")
    held = candidates.select(hashed, "repository", "owner").distinct()
    owners = held.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("value_hash").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners")
    )


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    most_owners: int = 3,
    most_repositories: int = 100,
    kinds: tuple[SecretKind, ...] = KINDS,
) -> DataFrame:
    """One row per span: repository, owner, start, end, kind, value, repositories, owners, live.

    ``live`` marks values that at most ``most_owners`` owners hold, in at most
    ``most_repositories`` repositories: what one owner pastes everywhere is an
    example too.  An opaque token is a secret only if it is live; other spans stay
    in any case.  Null
    and empty texts give no rows; a null owner counts as one owner.
    """
    candidates = stored(find_candidates(docs, text, repository, owner, kinds), "secret-candidates")
    return (
        candidates.withColumn("value_hash", F.sha2("value", 256))
        .join(value_ownership(candidates), "value_hash")
        .withColumn("live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
        .filter((F.col("kind") != "opaque") | F.col("live"))
    )


def _piece(text: Column, start: Column, end: Column) -> Column:
    return F.substr(text, (start + 1).cast("int"), (end - start).cast("int"))


def _marked(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each of the sorted ``spans``; those that overlap get one mark.

    A stretch of spans is replaced in the text up to its end only, and the rest waits.
    """

    def replace(acc: Column, part: Column) -> Column:
        end = F.greatest(acc["at"], F.array_max(F.transform(part, lambda x: x["end"])))
        # what every step needs travels with the result, so that it is computed once
        begin = F.struct(
            F.lit("").alias("text"), acc["at"].alias("at"), acc["at"].alias("first"), _piece(acc["rest"], F.lit(0), end - acc["at"]).alias("here")
        )
        filled = F.aggregate(
            part,
            begin,
            lambda done, x: F.struct(
                F.when(x["start"] < done["at"], done["text"])
                .otherwise(F.concat(done["text"], _piece(done["here"], done["at"] - done["first"], x["start"] - done["first"]), F.lit(mark)))
                .alias("text"),
                F.greatest(done["at"], x["end"]).alias("at"),
                done["first"].alias("first"),
                done["here"].alias("here"),
            ),
            lambda done: done["text"],
        )
        rest = F.substr(acc["rest"], (end - acc["at"] + 1).cast("int"))
        return F.struct(F.concat(acc["done"], F.array(filled)).alias("done"), rest.alias("rest"), end.alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("done"), text.alias("rest"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(_stretches(spans), start, replace, lambda acc: F.concat(F.array_join(acc["done"], ""), acc["rest"]))


def redact(docs: DataFrame, spans: DataFrame, text: str = "text", key: str = "doc_id", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``spans`` (key, start, end) replaced by ``mark``.

    Overlapping spans become one mark.  Columns and rows stay as they are.
    """
    # the other columns wait in a struct, so that none of them can have a name used here
    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    by_doc = spans.groupBy(F.col("repository").alias("holder")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    rebuilt = F.when(F.col("spans").isNotNull(), _marked(F.col("text"), F.col("spans"), mark))
    return packed.join(by_doc, F.col("key") == F.col("holder"), "left").select(
        *[F.coalesce(rebuilt, "text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    )
