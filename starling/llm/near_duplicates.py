"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words (letters in one case, without punctuation).
Two documents are linked if their multisets overlap in at least 0.8 of their union.

1. Documents with the same multiset are copies; one of them stands for all from here on.
2. Each gets a BagMinHash signature. A shingle that occurs w times owns the levels 0 to w of a
   weight axis. The axis is cut into ranges [0, 1), [1, 2), [2, 4), [4, 8) ..., and each range of
   each shingle has a Poisson process of its own, seeded by the shingle, with a rate equal to its
   width. A point carries a level within its range and counts if the shingle's weight reaches it.
   The earliest point in each register is the signature. Two signatures agree in a register with
   a probability equal to the weighted Jaccard similarity, and frequent shingles cost no more
   than a few points. Points after a time by which all registers are full are never made.
3. Signatures are cut into bands, and documents equal in a band meet in a bucket. In a bucket of at
   most LEADERS documents each is compared with each. A larger one has LEADERS leaders, and all its
   members are compared with those first. Leaders are the documents that share the most buckets with
   others, which is what an original does that many copies were made from. That joins most groups.
   Then all members that are still in different groups are compared, so no link between documents
   that meet is lost. These comparisons are made and verified in blocks of bounded size. A block gives
   only the links that join its groups, fewer than it has documents. The number of comparisons is that
   of the members outside a bucket's largest group times all its members: none for a group in one
   piece, but it grows with the square of a bucket in which many members lie just below the similarity
   asked for.
4. A comparison starts with four bits of each register. Similar documents agree in enough of them,
   and most pairs below the limit do not.
5. Pairs are verified on the multisets themselves, and connected pairs form the classes. First each
   document is compared with its foremost leader only, which joins most groups. After that a bucket
   gives only pairs of documents from different groups, so a large group makes few pairs.

Similar documents miss each other in all 32 bands of six registers with a probability of 6e-5 at
a similarity of 0.8, and less above. The first comparison drops 1 in 200 of them at 0.8, and fewer
than one in a million at 0.9.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.batches import slices, texts_of
from starling.llm.components import components
from starling.llm.storage import stored
from starling.llm.words import ALPHANUMERIC, BASE, FOLD, find_words, mix, powers, text_bytes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 32, 6
# The bands take half of the registers; the first comparison takes all.
REGISTERS = 2 * BANDS * BAND_REGISTERS
SKETCH_BITS = 4
# Two documents agree in 312 of 384 registers on average at a similarity of 0.8, in 276 at 0.7.
LEAST_EQUAL = 292
# With 16 leaders, a group of 2,800 near copies fell into one piece already; with 4, one document in
# 350 was left to the comparison of all.
LEADERS = 16
# So many documents on either side are compared in one block; their sketches take 400 KB.
BLOCK = 1000
# And so many of their shingles, on average for each document; longer documents make more blocks.
BLOCK_SHINGLES = 4000
# So many doc_ids take about 50 MB on each executor. More are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, ...]:
    """Distinct shingles of each text in order: text number, hash and weight. A text of fewer
    than `size` words has one shingle, all its words."""
    data, bounds = text_bytes(texts)
    words = find_words(FOLD[data], bounds, ALPHANUMERIC)
    at, keys = words.windows(size)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < size))
    whole = np.zeros(len(short), np.uint64)
    for step in range(size - 1):
        here = words.first[short] + step
        inside = here < words.first[short + 1]
        whole[inside] = whole[inside] * BASE + words.hashes[here[inside]]
    text, keys = np.append(words.text[at], short), np.append(keys, mix(whole))
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (keys[1:] != keys[:-1]))
                         [:len(keys)])
    return text[new], keys[new], np.diff(np.append(new, len(keys)))


def _points(text, keys, weights, limits, least: np.ndarray) -> None:
    """Lower `least` (text by register) to the times of all points before each text's limit."""
    level = 0
    while len(keys):
        start, width = (0, 1) if level == 0 else (1 << level - 1, 1 << level - 1)
        owners = np.flatnonzero(weights > start)
        text, keys, weights = text[owners], keys[owners], weights[owners]
        seed, number = mix(keys + powers(BASE, level + 1)[level]), 0
        time, who = np.zeros(len(keys)), np.arange(len(keys))
        while len(who):
            number += 1
            bits = mix(seed[who] + np.uint64(number))
            time = time - np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width
            early = np.flatnonzero(time <= limits[text[who]])
            time, who, bits = time[early], who[early], mix(bits[early] ^ BASE)
            reached = start + (bits >> np.uint64(32)) * 2.0**-32 * width < weights[who]
            np.minimum.at(least, (text[who[reached]],
                                  (bits[reached] & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)),
                          time[reached])
        level += 1


def signatures(text: np.ndarray, keys: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """The BagMinHash registers of each text. Those of a text without shingles are infinite."""
    least = np.full((count, REGISTERS), np.inf)
    total = np.bincount(text, weights, count)
    factor = np.log(REGISTERS) + 3
    open_texts = total > 0
    while open_texts.any():
        limits = factor * REGISTERS / np.maximum(total, 1)
        mine = open_texts[text]
        _points(text[mine], keys[mine], weights[mine], limits, least)
        open_texts &= np.isinf(least).any(axis=1)
        factor *= 2
    return least


def _add_up(text: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """64-bit sums by text, which wrap around. The values lie in the order of their texts."""
    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    ends = np.searchsorted(text, np.arange(count + 1))
    return sums[ends[1:]] - sums[ends[:-1]]


FEATURES = ("doc_id long, copy_key long, copy_check long, size long, sketch array<long>, "
            "bands array<long>")


def sketches(registers: np.ndarray) -> np.ndarray:
    """Four bits of each register, as the first bits of all, then the second ones and so on."""
    bits = mix(registers)[:, None, :] >> np.arange(SKETCH_BITS, dtype=np.uint64)[None, :, None]
    packed = np.packbits((bits & np.uint64(1)).astype(np.uint8).reshape(len(registers), -1), axis=1)
    return packed.view(np.int64)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists of 64-bit numbers."""
    count, width = rows.shape
    bounds = np.arange(0, count * width + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(bounds, np.ascontiguousarray(rows).view(np.int64).ravel())


def document_features(docs: DataFrame) -> DataFrame:
    """For each document two sums over its multiset (equal for copies), the number of its
    shingles, a sketch of its registers, and a key for each band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                count = part.num_rows
                text, keys, weights = shingles(texts_of(part, "text"))
                wide = weights.astype(np.uint64)
                sums = [_add_up(text, mix(keys + wide * factor), count).view(np.int64)
                        for factor in powers(BASE, 3)[1:]]
                registers = signatures(text, keys, weights, count).view(np.uint64)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (count, 1))
                for step in range(BAND_REGISTERS):
                    bands = bands * BASE + registers[:, step:BANDS * BAND_REGISTERS:BAND_REGISTERS]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), *map(pa.array, sums),
                     pa.array(np.bincount(text, weights, count).astype(np.int64)),
                     lists(sketches(registers)), lists(mix(bands))],
                    names=[c.split()[0] for c in FEATURES.split(", ")])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, FEATURES)


def multisets(docs: DataFrame) -> DataFrame:
    """Each document's multiset as a set: every further occurrence of a shingle is an element of
    its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, keys, weights = shingles(texts_of(part, "text"))
                first = np.repeat(np.cumsum(weights) - weights, weights)
                nth = (np.arange(len(first)) - first).astype(np.uint64)
                elements = mix(np.repeat(keys, weights) + nth * BASE).view(np.int64)
                bounds = np.searchsorted(np.repeat(text, weights), np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()),
                     pa.ListArray.from_arrays(bounds.astype(np.int32), elements)],
                    names=["doc_id", "elements"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, elements array<long>")


def may_be_similar(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches leave room for the similarity asked for."""
    def differ(word: int) -> Column:
        # A register differs if any of its bits does.
        words = REGISTERS // 64
        return F.bit_count(reduce(Column.bitwiseOR, [
            F.col("sketch_a")[word + bit * words].bitwiseXOR(F.col("sketch_b")[word + bit * words])
            for bit in range(SKETCH_BITS)]))

    for end in "ab":
        pairs = pairs.join(features.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}"),
                                           F.col("sketch").alias(f"sketch_{end}")), end)
    return pairs.where(
        (F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b"))
        & (sum((differ(word) for word in range(REGISTERS // 64)), F.lit(0)) <= REGISTERS - LEAST_EQUAL)
    ).select("a", "b")


def multisets_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The multisets of the documents whose doc_id is in `ids`."""
    named = stored(ids.distinct(), "named")
    if named.count() <= BROADCAST_IDS:  # texts needn't move then
        named = F.broadcast(named)
    return stored(multisets(docs.join(named, "doc_id", "left_semi")), "multisets")


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose multisets are similar enough."""
    pairs = stored(pairs, "pairs")
    sets = multisets_of(pairs.select("a").union(pairs.select("b")).toDF("doc_id"), docs)
    one = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("of_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(one, "a").join(other, "b")
            .where(shared >= SIMILARITY * (F.size("of_a") + F.size("of_b") - shared))
            .select("a", "b"))


def bucket_members(features: DataFrame) -> DataFrame:
    """Rows band, doc_id, members (of the bucket) and rank for all buckets of several documents. The
    more documents one meets, the lower its rank."""
    entries = features.select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(entries.join(buckets, "band"), "buckets")
    ranks = shared.groupBy("doc_id").agg((-F.sum("members")).alias("rank"))
    return stored(shared.join(ranks, "doc_id"), "members")


def bucket_leaders(members: DataFrame, leaders: int | None) -> DataFrame:
    """Rows band, part, rank and doc_id of the documents that lead in a bucket. Parts keep lists of
    leaders short where all members lead."""
    if leaders is None:
        part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / LEADERS))
        return members.select("band", part.alias("part"), "rank", "doc_id")
    slot = F.when(F.col("members") <= leaders, F.col("doc_id")).otherwise(
        F.pmod(F.xxhash64("doc_id"), F.lit(leaders)))
    return (members.groupBy("band", slot.alias("slot")).agg(F.min(F.struct("rank", "doc_id")).alias("first"))
            .select("band", F.lit(0).alias("part"), "first.*"))


def pairs_between_groups(members: DataFrame, leading: DataFrame, groups: DataFrame,
                         leaders: int | None) -> DataFrame:
    """Pairs (a, b) of a member and a leader of its bucket that aren't in one group yet."""
    def grouped(rows: DataFrame) -> DataFrame:
        return (rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("group", F.coalesce("component", "doc_id")))

    lists = grouped(leading).groupBy("band", "part").agg(
        F.collect_list(F.struct("rank", "doc_id", "group")).alias("leaders"))
    # Where all lead, each pair is made from its member of higher rank only.
    all_lead = F.lit(True) if leaders is None else F.col("members") <= leaders
    apart = F.filter("leaders", lambda leader: (leader["group"] != F.col("group")) & (
        ~all_lead | (F.struct(leader["rank"], leader["doc_id"]) < F.struct("rank", "doc_id"))))
    met = grouped(members).join(lists, "band").select("doc_id", F.explode(apart).alias("leader"))
    return met.select(F.least("doc_id", "leader.doc_id").alias("a"),
                      F.greatest("doc_id", "leader.doc_id").alias("b")).distinct()


def links_between_groups(block: pa.Table) -> pa.Table:
    """Links (a, b) that join the groups of a block: similar documents, one with `apart` and one without.

    Each document with `apart` is compared with all others outside its group, first by size and sketch,
    then by multiset. Groups with a link are one from then on.
    """
    doc_id, group, size, apart = (block.column(name).to_numpy()
                                  for name in ("doc_id", "group", "size", "apart"))
    group = group.copy()
    sketch = pc.list_flatten(block.column("sketch")).to_numpy().reshape(len(block), SKETCH_BITS, -1)
    elements = pc.list_flatten(block.column("elements")).to_numpy()
    count = pc.list_value_length(block.column("elements")).to_numpy().astype(np.int64)
    ends = np.cumsum(count)
    others = np.flatnonzero(~apart)
    their_size, their_sketch = size[others], sketch[others]
    one, other = [], []
    for row in np.flatnonzero(apart):
        # A register differs if any of its bits does.
        differ = np.bitwise_or.reduce(their_sketch ^ sketch[row], axis=1).view(np.uint64)
        near = others[
            (np.bitwise_count(differ).sum(axis=1) <= REGISTERS - LEAST_EQUAL) & (group[others] != group[row])
            & (np.minimum(their_size, size[row]) >= SIMILARITY * np.maximum(their_size, size[row]))]
        if not len(near):
            continue
        own = np.sort(elements[ends[row] - count[row]:ends[row]])
        theirs = np.concatenate([elements[ends[n] - count[n]:ends[n]] for n in near])
        found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        shared = np.add.reduceat(found, np.cumsum(count[near]) - count[near], dtype=np.int64)
        near = near[shared >= SIMILARITY * (count[row] + count[near] - shared)]
        joined, first = np.unique(group[near], return_index=True)
        one.append(np.full(len(first), doc_id[row]))
        other.append(doc_id[near[first]])
        group[np.isin(group, joined)] = group[row]
    one, other = (np.concatenate([*ids, np.empty(0, np.int64)]).astype(np.int64) for ids in (one, other))
    return pa.table({"a": np.minimum(one, other), "b": np.maximum(one, other)})


def similar_in_blocks(members: DataFrame, groups: DataFrame, features: DataFrame, docs: DataFrame,
                      block: int = BLOCK) -> DataFrame:
    """Links (a, b) between similar members of one bucket that aren't in one group yet, enough to
    connect all of them.

    Every such pair has an end outside the group that most members of the bucket belong to. So the
    members outside it are compared with all, about `block` with `block` at a time.
    """
    grouped = (members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("group", F.coalesce("component", "doc_id"))
               .join(features.select("doc_id", "size", "sketch"), "doc_id"))
    largest = (grouped.groupBy("band", "group").agg(F.count("*").alias("grouped"), F.sum("size").alias("shingles"))
               .groupBy("band").agg(F.max(F.struct("grouped", "group", "shingles")).alias("largest"),
                                    F.sum("shingles").alias("shingles")))

    def blocks(documents: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(documents, shingles / BLOCK_SHINGLES) / block)

    rows = stored(grouped.join(largest, "band").where("members > largest.grouped")
                  .select("band", "doc_id", "group", "size", "sketch",
                          (F.col("group") != F.col("largest.group")).alias("apart"),
                          blocks(F.col("members") - F.col("largest.grouped"),
                                 F.col("shingles") - F.col("largest.shingles")).alias("blocks_apart"),
                          blocks(F.col("members"), F.col("shingles")).alias("blocks")), "compared")
    rows = rows.join(multisets_of(rows.select("doc_id"), docs), "doc_id")

    def side(these: DataFrame, apart: bool, own: str, other: str) -> DataFrame:
        return these.select("band", "doc_id", "group", "size", "sketch", "elements", F.lit(apart).alias("apart"),
                            F.pmod(F.xxhash64("doc_id"), own).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    return (side(rows.where("apart"), True, "blocks_apart", "blocks")
            .unionByName(side(rows, False, "blocks", "blocks_apart"))
            .groupBy("band", "blocks_apart", "blocks").applyInArrow(links_between_groups, "a long, b long")
            .distinct())


def similar_pairs(features: DataFrame, docs: DataFrame, leaders: int | None = LEADERS) -> DataFrame:
    """Links (a, b) between documents of `features`, enough to connect every pair found similar."""
    members = bucket_members(features)
    leading = stored(bucket_leaders(members, leaders), "leaders")
    first = leading.groupBy("band").agg(F.min(F.struct("rank", "doc_id")).alias("first"))
    foremost = (members.join(first, "band").groupBy("doc_id").agg(F.min("first").alias("first"))
                .select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")).where("a != b"))
    groups = stored(components(verified(may_be_similar(foremost, features), docs)), "groups")
    apart = pairs_between_groups(members, leading, groups, leaders)
    links = groups.union(verified(may_be_similar(apart, features), docs))
    if leaders is None:
        return links
    large = members.where(F.col("members") > leaders)
    if large.isEmpty():
        return links
    groups = stored(components(links), "groups")
    return groups.union(similar_in_blocks(large, groups, features, docs))


def duplicate_classes(docs: DataFrame, leaders: int | None = LEADERS) -> DataFrame:
    """One row per document: doc_id, class_id (the least doc_id of its class), copy_of (the least
    doc_id with the same shingles) and class_size.

    A document without near duplicates is a class of its own. Texts without words, null ones
    included, are copies of each other. Rows with a null doc_id take no part; rows that repeat a
    doc_id with its text are one document each and share a class. Other columns are not read. An
    empty table gives no rows. In large buckets, `leaders` documents are compared with the others before
    the rest; None compares all at once. The classes are the same.
    """
    features = stored(document_features(docs), "features")
    copies = ["copy_key", "copy_check"]
    first = stored(features.groupBy(*copies).agg(
        F.min(F.struct("doc_id", "size", "sketch", "bands")).alias("first"),
        F.count("*").alias("copies")).select(*copies, "copies", "first.*"), "distinct")
    links = similar_pairs(first.where("size > 0"), docs, leaders)
    joined = components(links).withColumnRenamed("node", "doc_id")
    classes = (first.select(*copies, "copies", "doc_id").join(joined, "doc_id", "left")
               .select(*copies, "copies", F.col("doc_id").alias("copy_of"),
                       F.coalesce("component", "doc_id").alias("class_id")))
    sizes = classes.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    return (features.select("doc_id", *copies).join(classes.join(sizes, "class_id"), copies)
            .select("doc_id", "class_id", "copy_of", "class_size"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that come first in their class, with all their columns. Rows with a null
    doc_id stay."""
    later = duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
