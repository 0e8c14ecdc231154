"""Ranking documents for items by their common terms, without an index of the documents.

The terms of all items form one Aho-Corasick automaton. Each term in it is guarded by a blank on
either side, and each text is reduced to its terms with blanks between them, so a match is a whole
term and every occurrence is found in one pass over the text. The pass runs twice: first it counts
in how many documents each term occurs, then it scores. What a term adds to a document's score
goes to every item that holds the term. Each task keeps the best documents of each item, so only
those leave it.

A block of items makes one automaton, and its size is bounded by BLOCK_TERMS. Every further block
costs another two passes over the documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.batches import slices, texts_of
from starling.llm.words import ALPHANUMERIC, FOLD, text_bytes

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BLOCK_TERMS = 200_000
# Scores of so many pairs of document and item are held at once.
CELLS = 2_000_000

# Bytes of a text as the automaton reads them: terms in one case, all else blank.
READ = np.where(ALPHANUMERIC, FOLD, ord(" ")).astype(np.uint8)

BLANK_AFTER = [pa.scalar(own, pa.large_string()) for own in ("", " ")]
MATCH = np.dtype([("end", np.int64), ("term", np.int64)])


def terms_of(text: str | None) -> set[bytes]:
    """The distinct terms of a text, with A to Z in lower case."""
    return set(TERM.findall((text or "").encode().lower()))


class ItemBlock:
    """Some items: their ids, their terms in one automaton, and the items of each term."""

    def __init__(self, items: dict[object, set[bytes]]):
        self.ids = list(items)
        self.terms = sorted(set().union(*items.values()))
        number = {term: i for i, term in enumerate(self.terms)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, i in number.items():
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()
        pairs = np.array([(number[term], item) for item, own in enumerate(items.values())
                          for term in own], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.holders = pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(self.terms) + 1))


def item_blocks(items: DataFrame, most: int = BLOCK_TERMS) -> Iterator[ItemBlock]:
    """The items with terms, in blocks of at most `most` terms or one item. Rows that repeat an
    item_id make one item."""
    held: dict[object, set[bytes]] = {}
    size = 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        own = terms_of(row["text"])
        if size + len(own) > most and held and row["item_id"] not in held:
            yield ItemBlock(held)
            held, size = {}, 0
        if own:
            held.setdefault(row["item_id"], set()).update(own)
            size += len(own)
    if held:
        yield ItemBlock(held)


def scan(texts: pa.Array, block: ItemBlock) -> tuple[np.ndarray, ...]:
    """The number of terms of each text, and the block's terms found: text, term and count."""
    data, bounds = text_bytes(pc.binary_join_element_wise(texts, *BLANK_AFTER))
    data = np.append(np.uint8(32), READ[data])
    starts = (data[1:] != 32) & (data[:-1] == 32)
    sizes = np.diff(np.append(0, np.cumsum(starts))[bounds])
    found = np.fromiter(block.automaton.iter(data.tobytes().decode("latin-1")), MATCH)
    # A match ends with the blank after its term, which belongs to the term's own text.
    text = np.searchsorted(bounds, found["end"] - 1, "right") - 1
    keys, counts = np.unique(text * len(block.terms) + found["term"], return_counts=True)
    return sizes, *np.divmod(keys, len(block.terms)), counts


def corpus_counts(docs: DataFrame, block: ItemBlock) -> tuple[int, int, np.ndarray]:
    """The documents with a term, all terms in them, and the documents that hold each term of the
    block. Each task sends one sum for each term."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        sums = np.zeros(len(own.terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, _, term, _ = scan(texts_of(part, "text"), own)
                sums[:-2] += np.bincount(term, minlength=len(own.terms))
                sums[-2:] += (sizes > 0).sum(), sizes.sum()
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])],
                                         names=["term", "held"])

    rows = (docs.select("text").mapInArrow(run, "term long, held long")
            .groupBy("term").agg(F.sum("held").alias("held")).toPandas())
    sums = np.zeros(len(block.terms) + 2, np.int64)
    sums[rows["term"]] = rows["held"]
    return int(sums[-2]), int(sums[-1]), sums[:-2]


class Best:
    """The best `k` documents of each item so far; of equal scores the smaller doc_id wins."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.floor = np.ones(items, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Scores with a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.floor)
        score = np.append(self.score, scores[row, item])
        item, doc = np.append(self.item, item), np.append(self.doc, docs[row])
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.k
        full = place == self.k - 1
        self.floor[item[full]] = score[full]
        self.item, self.score, self.doc = item[kept], score[kept], doc[kept]


def best_in_block(docs: DataFrame, block: ItemBlock, k: int) -> DataFrame:
    """The best documents of each item of a block: item (its number), doc_id, score, rank."""
    spark = docs.sparkSession
    with_terms, all_terms, held = corpus_counts(docs, block)
    weight = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * own + 1)))
                       for own in held.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((block, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weight = shared.value
        best, items = Best(len(own.ids), k), len(own.ids)
        rows = max(1, CELLS // items)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
                sizes, text, term, count = scan(texts_of(part, "text"), own)
                length = 10 + 90 * sizes * with_terms // max(all_terms, 1)
                gain = weight[term] * (1_000_000_000 * count // (1000 * count + 8 * length[text]))
                for start in range(0, len(ids), rows):
                    a, b = np.searchsorted(text, [start, start + rows])
                    # Each term found goes to all items that hold it.
                    copies = np.diff(own.first)[term[a:b]]
                    within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    item = own.holders[np.repeat(own.first[term[a:b]], copies) + within]
                    scores = np.zeros((min(rows, len(ids) - start), items), np.int64)
                    np.add.at(scores.reshape(-1),
                              np.repeat(text[a:b] - start, copies) * items + item,
                              np.repeat(gain[a:b], copies))
                    best.add(scores, ids[start:start + rows])
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (best.item, best.doc, best.score))),
                                         names=["item", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(run, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest-scoring documents of each item: item_id, rank, doc_id and score.

    `docs` has doc_id and text, `items` item_id and text; other columns are not read. A document
    scores by the items' terms in it, rare terms and short documents more. Only scores above 0
    count, and equal scores are ranked by doc_id. Null and empty texts have no terms. Documents
    without a doc_id take no part; rows that repeat one are ranked each for itself. Rows that
    repeat an item_id make one item with the terms of all. Empty tables give no rows.
    """
    docs = docs.where("doc_id is not null")
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    empty = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    found = []
    for block in item_blocks(items):
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {kind}")
        found.append(best_in_block(docs, block, k).join(F.broadcast(names), "item")
                     .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found, empty) if not found else reduce(DataFrame.union, found)
