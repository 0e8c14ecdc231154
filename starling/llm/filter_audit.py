"""How document filters interact: what each removes in every order, and its fair share.

Filters are players of a removal game. A coalition is a set of filters, and its worth is the
number of documents that fail at least one of them. The game's Hart-Mas-Colell potential is
computed recursively over all coalitions: the potential of a coalition is its worth plus the
potentials of the coalitions with one filter fewer, divided by its size. A filter's Shapley value
is the potential of all filters minus the potential without that filter. What a filter removes
after others is the difference in worth of two coalitions.

Spark reduces the documents to counts by the set of filters they fail. These are at most a few
hundred numbers for each part of the corpus, however many documents it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.storage import stored

BLANKS = " \t\n\v\f\r"


def word_list(text: Column) -> Column:
    """The words between blanks, in order."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that judge a text by itself. A: fewer than 200 words; B: under half of the words are
    distinct; C: over 3 % capital letters; D: a sign of markup or code."""
    words = word_list(text)
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents by part, set of failed filters (`failed`, a bit for each), good and toxic.

    The last bit stands for a text that occurs under a smaller doc_id. Every document counts as
    failing it at first; then the first document of each text is moved.
    """
    text = F.coalesce("text", F.lit(""))
    failures = list(text_failures(text).values())
    copy = 1 << len(failures)
    own = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                      F.unhex(F.sha2(text, 256)).alias("text_key"),
                      sum((fails.cast("int") * (1 << bit) for bit, fails in enumerate(failures)),
                          F.lit(0)).alias("failed"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    own = stored(own.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"]), "failures")
    kind = ["part", "failed", "good", "toxic"]
    every = own.groupBy(*kind).count()
    first = (own.groupBy("text_key")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", *kind)).alias("first"))
             .groupBy(*(F.col(f"first.{name}").alias(name) for name in kind)).count())
    moved = (every.withColumn("failed", F.col("failed") + copy)
             .union(first)
             .union(first.select("part", F.col("failed") + copy, "good", "toxic", -F.col("count"))))
    return moved.groupBy(*kind).agg(F.sum("count").alias("documents")).where("documents > 0")


def worths(counts: np.ndarray) -> np.ndarray:
    """The worth of every coalition, from the documents by set of failed filters."""
    sets = np.arange(len(counts))
    return ((sets[:, None] & sets) > 0) @ counts


def potentials(worth: np.ndarray, scale: int) -> list[int]:
    """`scale` times the potential of every coalition. With the factorial of the number of filters
    as the scale, all of them are whole numbers."""
    out = [0] * len(worth)
    for coalition in range(1, len(worth)):
        members = [1 << bit for bit in range(coalition.bit_length()) if coalition >> bit & 1]
        out[coalition] = (scale * int(worth[coalition])
                          + sum(out[coalition ^ one] for one in members)) // len(members)
    return out


def order_steps(counts: np.ndarray, good: np.ndarray, toxic: np.ndarray, names: str) -> list[tuple]:
    """A row for each order of the filters and each step in it."""
    total, everyone, scale = int(counts.sum()), len(counts) - 1, factorial(len(names))
    worth, good, toxic = worths(counts), worths(good), worths(toxic)
    potential = potentials(worth, scale)
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, number in enumerate(order, 1):
            one = 1 << number
            after = before | one
            removed = worth[after] - worth[before]
            rows.append(("".join(names[i] for i in order), step, total - worth[after], removed,
                         worth[one] - removed, worth[everyone] - worth[everyone ^ one],
                         good[after] - good[before], toxic[after] - toxic[before],
                         potential[everyone] - potential[everyone ^ one]))
            before = after
    return rows


STEPS = ("filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """The effect of five filters in all 120 orders, for each value of the column `part`.

    One row for each part, order and step: documents kept after the step, removed by it, redundant
    (they fail its filter but were gone before), unique_fails (they fail no other filter), good and
    toxic ones removed, and shapley, the filter's removals summed over all orders. Filters A to D
    are those of `text_failures`; E is failed by texts that occur under a smaller doc_id.

    A null text is empty and a null part the empty string. Rows without a doc_id come after all
    others. Of rows that repeat a doc_id with its text, one passes filter E. `labels` has doc_id,
    quality and toxic; if they repeat a doc_id, one mark is enough. Empty documents give no rows.
    """
    counts = failure_counts(docs, labels, part)
    kinds = F.collect_list(F.struct("failed", "good", "toxic", "documents")).alias("kinds")
    names = "ABCDE"
    fields = [f.split() for f in STEPS.split(", ")]
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, kinds in zip(*(column.to_pylist() for column in batch.columns)):
                sums = np.zeros((3, 1 << len(names)), np.int64)
                for kind in kinds:
                    own = [True, kind["good"], kind["toxic"]]
                    sums[own, kind["failed"]] += kind["documents"]
                columns = zip(*order_steps(*sums, names))
                made = [pa.array(map(int if kind != "string" else str, column), types[kind])
                        for column, (_, kind) in zip(columns, fields)]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(made[0])), *made],
                                                 names=["part", *(name for name, _ in fields)])

    # At most 128 kinds of documents in each part.
    return counts.groupBy("part").agg(kinds).mapInArrow(run, f"part string, {STEPS}")
