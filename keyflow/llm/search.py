"""Exact ranked search of all documents for each of many items.

A document's score for an item is a sum over the item's terms of a weight, which is
higher for rare terms, times a part that grows with the term's occurrences and
shrinks with the document's length.  All of it is integer arithmetic.

Both sides are put into trees.  Nodes of the item tree hold, for each term, the
largest weight of their items; nodes of the document tree hold the largest part of
their documents.  The product of two nodes is then at least the score of every pair
below them.  Where it does not reach the weakest 20th score that any of the node's
items has so far, the whole batch of pairs is left out, and the result stays exact.

Documents are first reduced to the terms that items use.  Each task then searches
its own documents and returns at most 20 of them per item.  Items are taken in
blocks of bounded size, which are sent to every task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import small_batches, stored

TOP = 20
#: About how much item text a block holds.
BLOCK_BYTES = 8 << 20
#: Children of a tree node.
FANOUT = 8
#: Cells (terms times documents) of the table that one document tree is built on.
CELLS = 1 << 22
#: ASCII letters, digits and all bytes beyond ASCII make up terms; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def reduced_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms), and the numbers and occurrences of the vocabulary's
    terms for every document that has a term."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, often, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                words = terms(text)
                known = np.array([t for w in words if (t := vocabulary.get(w)) is not None], np.int32)
                term, n = np.unique(known, return_counts=True)
                sizes.append(len(words))
                found.append(term)
                often.append(n)
                ends.append(ends[-1] + len(term))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *x]).astype(np.int32))) for x in (found, often)]
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "term", "often"])

    rows = docs.select("doc_id", "text").mapInArrow(reduce, "doc_id bigint, n bigint, term array<int>, often array<int>")
    return stored(rows.where("n > 0"), "reduced_documents")


def document_counts(reduced: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each of ``size`` terms; combined in each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("term").flatten().to_numpy(), minlength=size)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(held[at])], ["term", "held"])

    out = np.zeros(size, np.int64)
    for term, held in reduced.select("term").mapInArrow(count, "term int, held bigint").groupBy("term").agg(F.sum("held")).collect():
        out[term] = held
    return out


class ItemTree:
    """Items as sparse weights, in a tree of coordinate maxima.

    ``levels[0]`` holds the items and the last level one node; a node is a pair of
    term numbers and their weights."""

    def __init__(self, items: list[tuple[np.ndarray, np.ndarray]]):
        # Items with the same heaviest term become neighbours.
        self.order = sorted(range(len(items)), key=lambda i: int(items[i][0][items[i][1].argmax()]))
        self.levels = [[items[i] for i in self.order]]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([self._above(below[i : i + FANOUT]) for i in range(0, len(below), FANOUT)])

    @staticmethod
    def _above(nodes: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        term, place = np.unique(np.concatenate([t for t, _ in nodes]), return_inverse=True)
        most = np.zeros(len(term), np.int64)
        np.maximum.at(most, place, np.concatenate([w for _, w in nodes]))
        return term, most


def document_tree(parts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of the documents, and tables of maxima over ever larger runs of them.

    ``parts`` has a row for each term and a column for each document."""
    # Documents that owe most to the same term become neighbours.
    order = (parts * weights[:, None]).argmax(0).argsort(kind="stable")
    levels = [parts[:, order]]
    while levels[-1].shape[1] > 1:
        below = levels[-1]
        levels.append(np.maximum.reduceat(below, np.arange(0, below.shape[1], FANOUT), axis=1))
    return order, levels


class Search:
    """The best documents so far for each item of a tree."""

    def __init__(self, tree: ItemTree, top: int):
        self.tree, self.top = tree, top
        self.weakest = np.ones(len(tree.order), np.int64)  # A score has to be above 0.
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in tree.order]
        self.scored = 0

    def add(self, ids: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> None:
        top = len(levels) - 1
        self._visit(len(self.tree.levels) - 1, 0, levels, top, np.zeros(1, np.int64), ids[order])

    def _visit(self, height: int, node: int, levels: list[np.ndarray], depth: int, docs: np.ndarray, ids: np.ndarray) -> None:
        """Compare a node of items with nodes ``docs`` of documents, then their children."""
        term, weight = self.tree.levels[height][node]
        bound = weight @ levels[depth][np.ix_(term, docs)]
        span = FANOUT**height
        near = bound >= self.weakest[node * span : (node + 1) * span].min()
        docs = docs[near]
        if not len(docs):
            return
        if height == depth == 0:
            self._offer(node, bound[near], ids[docs])
            return
        if depth:
            docs = (docs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            docs = docs[docs < levels[depth - 1].shape[1]]
        children = range(node * FANOUT, min((node + 1) * FANOUT, len(self.tree.levels[height - 1]))) if height else [node]
        for child in children:
            self._visit(max(height - 1, 0), child, levels, max(depth - 1, 0), docs, ids)

    def _offer(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        self.scored += len(ids)
        scores, ids = np.concatenate([self.best[item][0], scores]), np.concatenate([self.best[item][1], ids])
        first = np.lexsort((ids, -scores))[: self.top]
        self.best[item] = scores[first], ids[first]
        if len(first) == self.top:
            self.weakest[item] = scores[first[-1]]


def search_block(docs: DataFrame, items: list[tuple[int, str | None]], top: int = TOP) -> DataFrame | None:
    """item (its place in ``items``), doc_id and score: each task's best documents.

    None if no item or no document has a term."""
    counted = [Counter(terms(text)) for _id, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
    reduced = reduced_documents(docs, vocabulary)
    n_docs, n_terms = reduced.agg(F.count("*"), F.sum("n")).first()
    if not vocabulary or not n_docs:
        return None
    held = document_counts(reduced, len(vocabulary)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held], np.int64)
    places = [i for i, c in enumerate(counted) if c]
    vectors = []
    for i in places:
        term = np.array([vocabulary[t] for t in counted[i]])
        vectors.append((term, weights[term] * np.array(list(counted[i].values()))))
    shared = docs.sparkSession.sparkContext.broadcast((ItemTree(vectors), weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, weights = shared.value
        found = Search(tree, top)
        step = max(FANOUT, CELLS // len(weights))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                term, often = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("term", "often"))
                doc = np.repeat(np.arange(len(part)), part.column("term").value_lengths().to_numpy())
                m = 75 + 25 * part.column("n").to_numpy() * n_docs // n_terms
                parts = np.zeros((len(weights), len(part)), np.int64)
                parts[term, doc] = 1_000_000_000 * often // (1000 * often + 12 * m[doc])
                found.add(part.column("doc_id").to_numpy(), *document_tree(parts, weights))
        item = np.repeat([places[i] for i in tree.order], [len(ids) for _, ids in found.best])
        scores, ids = (np.concatenate(x) for x in zip(*found.best))
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return reduced.where("doc_id is not null").mapInArrow(search, "item int, doc_id bigint, score bigint")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; only scores above 0 count, and
    equal scores rank by doc_id.  Null texts have no terms.  Repeated items are
    searched once; items that share an id but not a text are ranked each on its own.
    Documents without an id count in the statistics and are never returned."""
    small_batches(docs)
    items = items.select("item_id", "text").distinct()
    n_blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(n_blocks, 1)))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    out = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for number in range(n_blocks):
        rows = [tuple(r) for r in items.where(block == number).collect()]
        found = search_block(docs, rows, top)
        if found is not None:
            ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            names = docs.sparkSession.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "item int, item_id bigint")
            out = out.union(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return out
