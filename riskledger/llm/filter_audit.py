"""How quality filters interact: what each removes in every order in which they could run.

Each document fails some of the filters. For each part of the corpus, its documents are counted by the set of
filters that they fail, and the counts become a decision diagram with one level for each filter. Exchanging two
neighbouring levels gives the diagram of another order, so all orders follow from one diagram. In each, the path
on which every filter passes shows what is left after each step, and its side branches what each step removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.rows import map_rows, staged

#: The filters, in the order of the bits of a failure mask.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKUP = re.compile(r"[#$%&*|]")
Counts = tuple[int, ...]


def text_failures(text: str) -> int:
    """The mask of the filters that a text fails by itself (A to D).

    A: under 200 words. B: fewer than half of its words are distinct. C: over 2 % capital letters. D: markup signs.
    """
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text), bool(_MARKUP.search(text)))
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def failure_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of every row; filter E fails if a row with a smaller id has the same text.

    Texts are compared by a digest, over all parts. A row without an id has no smaller one and is not one.
    """

    def make():
        return lambda r: [(i, p, text_failures(t or "")) + (d,) for i, p, t, d in zip(r["doc_id"], r["part"], r["text"], r["digest"])]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
    rows = staged(map_rows(texts, make, f"doc_id {id_type}, part string, mask int, digest binary"), "failure-masks")
    # One row for each distinct text, found by its id, so copies in any number never meet in one task.
    firsts = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id")).select("first_id", F.col("digest").alias("first_digest"))
    found = rows.join(firsts, (rows["doc_id"] == firsts["first_id"]) & (rows["digest"] == firsts["first_digest"]), "left")
    repeated = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return found.select("doc_id", "part", F.when(repeated, F.col("mask").bitwiseOR(1 << FILTERS.index("E"))).otherwise(F.col("mask")).alias("mask"))


class FailureDiagram:
    """A decision diagram from filters to counts of documents; equal branches are kept once.

    A node of a level is the pair of its branches, numbers of nodes one level down: the first for documents that
    pass the level's filter, the second for those that fail it. ``counts`` holds what lies below each node.
    """

    def __init__(self, by_mask: dict[int, Counts], filters: int):
        zero = (0,) * len(next(iter(by_mask.values())))
        self.order = list(range(filters))
        self.nodes: list[list[tuple[int, int]]] = [[] for _ in range(filters)]
        self.counts: list[list[Counts]] = [[] for _ in range(filters + 1)]
        known: dict[Counts, int] = {}
        # Masks in the order in which a walk through the diagram meets them, the first filter deciding first.
        row = [self._leaf(by_mask.get(sum(1 << f for f in range(filters) if i >> (filters - 1 - f) & 1), zero), known) for i in range(1 << filters)]
        for level in reversed(range(filters)):
            made: dict[tuple[int, int], int] = {}
            row = [self._node(level, pair, made) for pair in zip(row[::2], row[1::2])]

    def _leaf(self, counts: Counts, known: dict[Counts, int]) -> int:
        if counts not in known:
            known[counts] = len(known)
            self.counts[-1].append(counts)
        return known[counts]

    def _node(self, level: int, pair: tuple[int, int], made: dict[tuple[int, int], int]) -> int:
        if pair not in made:
            made[pair] = len(made)
            self.nodes[level].append(pair)
            below = self.counts[level + 1]
            self.counts[level].append(tuple(a + b for a, b in zip(below[pair[0]], below[pair[1]])))
        return made[pair]

    def swap(self, level: int) -> None:
        """Exchange the filters of this level and the next; no other level changes."""
        old, made = self.nodes[level + 1], {}
        self.nodes[level + 1], self.counts[level + 1] = [], []
        for at, (passed, failed) in enumerate(self.nodes[level]):
            pairs = zip(old[passed], old[failed])
            self.nodes[level][at] = tuple(self._node(level + 1, pair, made) for pair in pairs)
        self.order[level : level + 2] = self.order[level : level + 2][::-1]

    def steps(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Along the path on which all filters pass: each filter, what it keeps and what it removes."""
        at = 0
        for level, filter_ in enumerate(self.order):
            passed, failed = self.nodes[level][at]
            yield filter_, self.counts[level + 1][passed], self.counts[level + 1][failed]
            at = passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to exchange with the next one, so that n filters go through all their orders, each once."""
    if n < 2:
        return
    inner, down = adjacent_swaps(n - 1), True
    while True:
        # The last filter walks through all places; then the others change once.
        yield from reversed(range(n - 1)) if down else range(n - 1)
        if (step := next(inner, None)) is None:
            return
        yield step + down
        down = not down


def order_steps(by_mask: dict[int, Counts], filters: str = FILTERS) -> list[tuple]:
    """What every step of every order does, from counts (documents, good ones, toxic ones) by failure mask.

    Returns ``filter_order``, ``step``, ``kept``, ``removed``, ``redundant``, ``unique_fails``, ``good_lost``,
    ``toxic_lost`` and ``shapley`` for each.
    """
    diagram = FailureDiagram(by_mask, len(filters))
    walks = [("".join(filters[f] for f in diagram.order), list(diagram.steps()))]
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        walks.append(("".join(filters[f] for f in diagram.order), list(diagram.steps())))
    # The first filter removes all that fail it, the last one only what no other removes.
    failing = {steps[0][0]: steps[0][2][0] for _, steps in walks}
    alone = {steps[-1][0]: steps[-1][2][0] for _, steps in walks}
    shares = dict.fromkeys(failing, 0)
    for _, steps in walks:
        for f, _, removed in steps:
            shares[f] += removed[0]
    return [
        (order, step, kept[0], removed[0], failing[f] - removed[0], alone[f], removed[1], removed[2], shares[f])
        for order, steps in walks
        for step, (f, kept, removed) in enumerate(steps, 1)
    ]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part of the corpus, every order of the five filters and each of its steps: what it keeps and removes.

    ``docs`` holds ``doc_id``, ``text`` and ``source``; the source names the part, null being the empty string. A null
    text is empty. ``labels`` holds ``doc_id``, ``quality`` and ``toxic``: documents labelled good (1) or toxic (1)
    are counted apart when removed. A document labelled several times has a label if any of its rows does.
    Each part has rows for all orders, zeros included; an empty table gives none. Columns: ``part``,
    ``filter_order``, ``step``, ``kept``, ``removed`` here, ``redundant`` (fail this filter, removed earlier),
    ``unique_fails`` (fail this one only), ``good_lost``, ``toxic_lost`` and ``shapley`` (removed by this filter, summed over all orders).
    """

    def is_one(name: str) -> Column:
        return F.max((F.coalesce(F.col(name), F.lit(0)) == 1).cast("int")).alias(name)

    labelled = labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    masks = failure_masks(docs).join(labelled, "doc_id", "left")
    counted = masks.groupBy("part", "mask").agg(F.count("*").alias("docs"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("quality", "toxic")])

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        by_mask = {int(m): (int(n), int(good), int(toxic)) for m, n, good, toxic in group[["mask", "docs", "quality", "toxic"]].itertuples(index=False)}
        steps = pd.DataFrame(order_steps(by_mask), columns=names[1:])
        steps.insert(0, "part", group["part"].iloc[0])
        return steps

    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    names = [c.split()[0] for c in schema.split(", ")]
    # At most one row for each set of failed filters, whatever the size of the part.
    return counted.groupBy("part").applyInPandas(audit, schema)
