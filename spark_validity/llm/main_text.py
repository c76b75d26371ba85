"""Main text of web pages with a tree-structured graphical model.

The nodes are the block elements of a page and its runs of text.  Each is either
content or not.  A node's own evidence comes from its tag, its classes and id
(whole, and the words in them), how long its text is and how much of it is linked;
potentials between
parent and child make neighbours in the tree agree, by kind: text nearly always
goes with its element, and so does whatever lies in a menu or an advert.  Messages passed from the
leaves up and from the root down give every node's exact marginal, and the runs
of text that are more likely content than not make up the article.

Both kinds of potentials are counted on labelled pages.  A page that marks its
article with <article> or <main> is labelled by that: what lies inside is
content, except for parts whose tag or whole class says otherwise.  What such
names usually mean counts like a few pages seen before, so a name that a site uses
in its own way is learned anew.  Pages without marks are read with what the others
have taught.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
SKIPPED = "script|style|template|noscript|title|textarea|select|button|svg|math|iframe|object|canvas|audio|video"
#: Elements that run along in a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and name words that stand for something beside the article.
ASIDE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header menu "
    "nav navbar navigation newsletter notice pagination popup promo promoted related replies share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_TAGS = frozenset(("article", "main"))
TELLING_TAGS = ASIDE_TAGS | set(ARTICLE_TAGS)
ARTICLE_WORDS = frozenset("article content entry post story".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    rf"|<({SKIPPED})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BEGUN_TAG = re.compile(r"<[a-z/!?]", re.IGNORECASE)

#: Bounds of the evidence that a node's names and telling tags give, and that its other features give together.
NAME_LIMIT, OWN_LIMIT = 20.0, 3.0
#: The usual meaning of a tag or name as evidence (more than its neighbours can outweigh), and as how many sightings it counts beside those on the pages.
USUAL, SIGHTINGS = 18.0, 20
#: Bounds of the evidence between parent and child, by kind of bond.
EDGE_LIMITS = {"aside": 8.0, "text": 8.0, "element": 5.0}


@dataclass
class Node:
    parent: int
    tag: str
    names: frozenset[str] = frozenset()
    words: frozenset[str] = frozenset()
    text: list[str] = field(default_factory=list)
    #: characters below the node, and how many of them are linked
    size: int = 0
    linked: int = 0

    def features(self) -> list[str]:
        links = " of links" if 2 * self.linked > self.size else ""
        found = [f"tag {self.tag}{links}", *(f"name {n}" for n in sorted(self.names)), *(f"word {w}" for w in sorted(self.words))]
        if self.tag == "#text":
            found.append(f"length {min(self.size, 4000).bit_length()}")
        return found

    def beside_article(self) -> bool:
        return self.tag in ASIDE_TAGS or not self.names.isdisjoint(ASIDE_WORDS)

    def edge(self, parent: Node) -> str:
        """The kind of the bond with the parent."""
        return "aside" if parent.beside_article() else "text" if self.tag == "#text" else "element"


def tree(page: str) -> list[Node]:
    """The nodes of a page, parents before children; broken markup gives some tree, too."""
    nodes = [Node(-1, "#page")]
    open_ = [0]
    run, links, at = None, 0, 0

    def add(text: str) -> None:
        nonlocal run
        if run is None:
            if not text.strip():
                return
            run = len(nodes)
            nodes.append(Node(open_[-1], "#text"))
        nodes[run].text.append(text)
        nodes[run].size += len(text)
        nodes[run].linked += len(text) * links

    # no tag ends after the last bracket, and looking for one there would take long on broken pages
    for token in TOKEN.finditer(page, 0, page.rfind(">") + 1):
        if token.start() > at:
            add(html.unescape(page[at : token.start()]))
        at = token.end()
        closing, tag, rest = token.group(2, 3, 4) if token[3] else token.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = 0 if closing else 1
            continue
        run, links = None, 0
        if closing:
            level = next((i for i in range(len(open_) - 1, 0, -1) if nodes[open_[i]].tag == tag), None)
            if level:
                del open_[level:]
            continue
        if nodes[open_[-1]].tag == "p" or (tag in ("li", "td", "th", "tr", "dt", "dd", "option") and nodes[open_[-1]].tag == tag):
            open_.pop()
        given = " ".join(m[1] or m[2] or m[3] or "" for m in NAMES.finditer(rest))
        names = frozenset(given.lower().split())
        nodes.append(Node(open_[-1], tag, names, frozenset(w.lower() for w in WORD.findall(given)) - names))
        if tag not in EMPTY and not rest.endswith("/"):
            open_.append(len(nodes) - 1)
    rest = BEGUN_TAG.split(page[at:], maxsplit=1)[0]
    if rest:
        add(html.unescape(rest))
    for node in reversed(nodes[1:]):
        nodes[node.parent].size += node.size
        nodes[node.parent].linked += node.linked
    return nodes


def labels(nodes: list[Node]) -> list[bool] | None:
    """Which nodes lie in the marked article; None if nothing is marked."""
    if not any(n.tag in ARTICLE_TAGS for n in nodes):
        return None
    found = [False]
    for node in nodes[1:]:
        found.append((found[node.parent] or node.tag in ARTICLE_TAGS) and not node.beside_article())
    return found


@dataclass(frozen=True)
class ContentModel:
    """Log-odds of content for each feature, and by kind of bond the probabilities of a child's state given its parent's."""

    weights: dict[str, float]
    child: dict[str, tuple[float, float, float, float]]

    def own(self, node: Node) -> float:
        telling, other = 0.0, 0.0
        for feature in node.features():
            if feature.startswith("name ") or node.tag in TELLING_TAGS:
                telling += self.weights.get(feature, 0.0)
            else:
                other += self.weights.get(feature, 0.0)
        return max(-NAME_LIMIT, min(NAME_LIMIT, telling)) + max(-OWN_LIMIT, min(OWN_LIMIT, other))


def _usual() -> dict[str, float]:
    """Evidence of tags and names before any page is read."""
    outside = [*(f"tag {t}" for t in ASIDE_TAGS), *(f"tag {t} of links" for t in ASIDE_TAGS), *(f"name {w}" for w in ASIDE_WORDS)]
    inside = [*(f"tag {t}" for t in ARTICLE_TAGS), *(f"name {w}" for w in ARTICLE_WORDS)]
    return dict.fromkeys(outside, -USUAL) | dict.fromkeys(inside, USUAL)


def _limited(x: float) -> float:
    return max(-60.0, min(60.0, x))


def marginals(nodes: list[Node], model: ContentModel) -> list[float]:
    """Log-odds of content of every node, by one pass of messages up the tree and one down."""
    bonds = [model.child[n.edge(nodes[max(n.parent, 0)])] for n in nodes]
    belief = [model.own(n) for n in nodes]
    up = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        t00, t01, t10, t11 = bonds[i]
        odds = math.exp(_limited(belief[i]))
        up[i] = math.log((t10 + t11 * odds) / (t00 + t01 * odds))
        belief[nodes[i].parent] += up[i]
    for i in range(1, len(nodes)):
        t00, t01, t10, t11 = bonds[i]
        odds = math.exp(_limited(belief[nodes[i].parent] - up[i]))
        belief[i] += math.log((t01 + t11 * odds) / (t00 + t10 * odds))
    return belief


def article(page: str, model: ContentModel) -> str:
    """The text blocks of the article, one space for any white space, joined by an empty line."""
    nodes = tree(page)
    blocks = (" ".join("".join(n.text).split()) for n, odds in zip(nodes, marginals(nodes, model), strict=True) if n.text and odds > 0)
    return "\n\n".join(b for b in blocks if b)


def train_content_model(pages: DataFrame, html_: str = "html", key: str = "page_id", sample: int = 2_000, features: int = 5_000) -> ContentModel:
    """Counts features and parent-child states on at most ``sample`` pages that mark their article.

    The ``features`` most frequent ones are used.  Without any marked page only the
    usual meaning of names and the agreement of neighbours decide.
    """

    def counted(batches):
        for batch in batches:
            found: Counter = Counter()
            for page in batch.column(0).to_pylist():
                nodes = tree(page)
                marked = labels(nodes) or []
                for node, inside in zip(nodes, marked, strict=False):
                    found.update((f, inside) for f in node.features())
                    if node.parent >= 0:
                        found[f"{node.edge(nodes[node.parent])} in {marked[node.parent]}", inside] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.bool_()), pa.array(found.values(), pa.int64())],
                ["feature", "inside", "n"],
            )

    named = pages.select(F.col(key).alias("key"), F.col(html_).alias("html"))
    marked = named.filter(F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    # only the keys are sorted; at most ``sample`` of them are broadcast
    keys = marked.select("key").orderBy(F.xxhash64("key"), "key").limit(sample)
    chosen = marked.join(F.broadcast(keys), "key", "left_semi").select("html")
    sums = chosen.mapInArrow(counted, "feature string, inside boolean, n long").groupBy("feature").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("yes"), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("no")
    )
    seen = {r["feature"]: (r["yes"], r["no"]) for r in sums.orderBy(F.desc(F.col("yes") + F.col("no")), "feature").limit(features).collect()}
    edges = {}
    for kind, limit in EDGE_LIMITS.items():
        stay = []
        for parent in (False, True):
            yes, no = seen.pop(f"{kind} in {parent}", (0, 0))
            same, other = (yes, no) if parent else (no, yes)
            agree = math.log((same + 0.5) / (other + 0.5)) if same + other else limit
            stay.append(1 / (1 + math.exp(-max(1.0, min(limit, agree)))))
        edges[kind] = (stay[0], 1 - stay[0], 1 - stay[1], stay[1])
    all_yes, all_no = (sum(v[i] for k, v in seen.items() if k.startswith("tag ")) + 1 for i in (0, 1))
    weights = {k: math.log((yes + 0.5) / all_yes) - math.log((no + 0.5) / all_no) for k, (yes, no) in seen.items()}
    for name, usual in _usual().items():
        times = sum(seen.get(name, (0, 0)))
        weights[name] = (SIGHTINGS * usual + times * weights.get(name, 0.0)) / (SIGHTINGS + times)
    return ContentModel(weights, edges)


def extract_main_text(pages: DataFrame, model: ContentModel, html_: str = "html", key: str = "page_id") -> DataFrame:
    """One row per page: key and text; the text is empty for null or empty pages and for pages without an article."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [article(page.as_py() or "", shared.value) for page in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["key", "text"])

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(F.col(key).alias("key"), F.col(html_).alias("html")).mapInArrow(extracted, f"key {kind}, text string")
