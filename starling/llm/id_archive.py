"""An archive of token ids in plain binary files, with access by document key in constant time.

Payload files hold nothing but ids, document after document in ascending doc_id order. An index
says where each document lies. The keys are dealt into buckets by a hash. Each bucket has a
minimal perfect hash function: keys that fall alone on a bit of the first level are done, the rest
go on to the next one, and a key's slot is the number of set bits before its own. The slot holds
the key's fingerprint, payload file, place and length. Fingerprints are whole keys, so an absent
key is never taken for a present one.

A task names its files after itself and a random number and returns those names, so what a lost
or repeated task leaves behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from io import BytesIO

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.batches import slices, texts_of
from starling.llm.tokens import load_tokenizer, text_ids
from starling.llm.words import BASE, mix, powers

# Documents in a bucket of the index, on average: about 20 MB. A smaller archive has up to
# LEAST_BUCKETS buckets, so that several tasks share its index.
BUCKET_KEYS = 500_000
LEAST_BUCKETS, LEAST_KEYS = 64, 2000
# Bits of a level for each key that comes to it.
SPREAD = 2
KEY_SEED = 42  # of Spark's xxhash64
ENTRY = np.dtype([("key", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("tokens", "<i8")])


def level_places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + powers(BASE, level + 2)[-1]) % np.uint64(bits)).astype(np.int64)


@dataclass
class PerfectHash:
    """Slots 0 to n - 1 for n distinct keys. sizes: the bits of each level; bits: all levels."""

    sizes: np.ndarray
    bits: np.ndarray

    def __post_init__(self):
        self.before = np.append(0, np.cumsum(self.bits, dtype=np.int64))
        self.starts = np.append(0, np.cumsum(self.sizes))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """`keys` are distinct 64-bit numbers."""
        levels = []
        while len(keys):
            size = max(64, SPREAD * len(keys))
            at = level_places(keys, len(levels), size)
            levels.append(np.bincount(at, minlength=size) == 1)
            keys = keys[~levels[-1][at]]
        return cls(np.array([len(own) for own in levels], np.int64),
                   np.concatenate([np.zeros(0, bool), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key. One that wasn't given to `of` gets any slot, or -1."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = self.starts[level] + level_places(keys[left], level, size)
            found = self.bits[at]
            out[left[found]] = self.before[at[found]]
            left = left[~found]
        return out


@dataclass
class Bucket:
    """Part of the index: a slot for each key, and the further rows of keys that repeat."""

    hash: PerfectHash
    slots: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> Bucket:
        entries = np.sort(entries, order=["key", "shard", "offset"])
        again = np.append(False, entries["key"][1:] == entries["key"][:-1])[:len(entries)]
        first = entries[~again]
        found = PerfectHash.of(first["key"])
        slots = np.empty_like(first)
        slots[found.slots(first["key"])] = first
        return cls(found, slots, entries[again])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entries of the keys that are present, repeated rows included."""
        if not len(self.slots):
            return self.slots
        slots = self.hash.slots(keys)
        first = self.slots[slots[slots >= 0]]
        first = first[first["key"] == keys[slots >= 0]]
        more = self.repeats[np.isin(self.repeats["key"], keys)] if len(self.repeats) else self.repeats
        return np.append(first, more)

    def write(self, path: str) -> None:
        out = BytesIO()
        np.savez(out, sizes=self.hash.sizes, bits=np.packbits(self.hash.bits), slots=self.slots,
                 repeats=self.repeats)
        files, at = fs.FileSystem.from_uri(path)
        with files.open_output_stream(at) as file:
            file.write(out.getbuffer())


@lru_cache(maxsize=8)
def read_bucket(path: str) -> Bucket:
    files, at = fs.FileSystem.from_uri(path)
    with files.open_input_file(at) as file:
        held = np.load(BytesIO(file.read()))
    bits = np.unpackbits(held["bits"])[:held["sizes"].sum()].astype(bool)
    return Bucket(PerfectHash(held["sizes"], bits), held["slots"], held["repeats"])


def write_payload(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of all documents; return where each lies: key, shard, offset, tokens, file."""
    width = id_width(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"ids-{shard:06d}-{uuid.uuid4().hex[:12]}.bin"
        file, at, end = None, 0, np.array([end_id], width).tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                held = [np.frombuffer(text_ids(text, tokenizer), "<u4").astype(width).tobytes() + end
                        for text in texts_of(part, "text").to_pylist()]
                if file is None:
                    files, root = fs.FileSystem.from_uri(folder)
                    file = files.open_output_stream(f"{root}/{name}")
                file.write(b"".join(held))
                tokens = np.array([len(ids) for ids in held], np.int64) // np.dtype(width).itemsize
                offsets = at + np.cumsum(tokens) - tokens
                at += int(tokens.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(np.full(len(held), shard, np.int32)),
                     pa.array(offsets), pa.array(tokens), pa.array([name] * len(held))],
                    names=["key", "shard", "offset", "tokens", "file"])
        if file is not None:
            file.close()

    return (docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(run, "key long, shard int, offset long, tokens long, file string"))


def id_width(tokenizer: str) -> str:
    """Ids take two bytes where the vocabulary allows it."""
    return "<u2" if load_tokenizer(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_index(entries: DataFrame, folder: str) -> DataFrame:
    """Write the buckets of the index; return their files: bucket, buckets and file."""
    count = entries.count()
    buckets = max(count // BUCKET_KEYS, min(count // LEAST_KEYS, LEAST_BUCKETS)) + 1

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        held = np.empty(rows.num_rows, ENTRY)
        for name in ENTRY.names:
            held[name] = rows.column(name).to_numpy()
        name = f"index-{key[0].as_py():06d}-{uuid.uuid4().hex[:12]}.npz"
        Bucket.of(held).write(f"{folder}/{name}")
        return pa.table({"bucket": [key[0].as_py()], "buckets": [buckets], "file": [name]},
                        pa.schema([("bucket", pa.int32()), ("buckets", pa.int32()), ("file", pa.string())]))

    return (entries.select(bucket_of("key", buckets).alias("bucket"), *ENTRY.names)
            .groupBy("bucket").applyInArrow(run, "bucket int, buckets int, file string"))


def write_archive(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of all documents and their index to a new shared folder.

    A document is its ids by the tokenizer file `tokenizer`, then `end_id`; a null or empty text is
    `end_id` alone. Rows without a doc_id are left out. doc_id is the documents' key: rows that
    repeat one lie next to each other, and all of them are found. Only doc_id and text are read.
    An empty table gives an empty archive.
    """
    spark = docs.sparkSession
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(f"{root}/payload")
    files.create_dir(f"{root}/index")
    write_payload(docs, f"{folder}/payload", tokenizer, end_id).write.parquet(f"{folder}/places")
    entries = spark.read.parquet(f"{folder}/places")
    shards = entries.groupBy("shard", "file").agg(F.sum("tokens").alias("tokens"))
    # One row for each payload file.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (shards.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .withColumn("width", F.lit(id_width(tokenizer))).write.parquet(f"{folder}/shards"))
    write_index(entries, f"{folder}/index").write.parquet(f"{folder}/buckets")


def find_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Where the documents with the given doc_ids lie: doc_id, file, width, offset and tokens, and
    start, the ids of all documents before it. Absent and null keys give no row."""
    buckets = spark.read.parquet(f"{folder}/buckets")
    first = buckets.first()
    if first is None:
        buckets, count = buckets.limit(0), 1
    else:
        count = first["buckets"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_id").to_numpy(zero_copy_only=False)
            names, which = np.unique(batch.column("file").to_numpy(zero_copy_only=False),
                                     return_inverse=True)
            for number, name in enumerate(names):
                found = read_bucket(f"{folder}/index/{name}").find(keys[which == number])
                yield pa.RecordBatch.from_arrays([pa.array(found[n]) for n in ENTRY.names],
                                                 names=["doc_id", *ENTRY.names[1:]])

    wanted = (keys.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
              .withColumn("bucket", bucket_of("doc_id", count))
              .join(buckets.select("bucket", "file"), "bucket")
              .repartition("bucket").sortWithinPartitions("bucket").select("doc_id", "file"))
    places = wanted.mapInArrow(run, "doc_id long, shard int, offset long, tokens long")
    shards = spark.read.parquet(f"{folder}/shards").select("shard", "file", "width", "first")
    return places.join(shards, "shard").select(
        "doc_id", "file", "width", "offset", "tokens", (F.col("first") + F.col("offset")).alias("start"))


def read_ids(folder: str, name: str, width: str, offset: int, tokens: int) -> np.ndarray:
    """The ids at one place of a payload file."""
    file, size = open_payload(f"{folder}/payload/{name}"), np.dtype(width).itemsize
    return np.frombuffer(file.read_at(tokens * size, offset * size), width)


@lru_cache(maxsize=4)
def open_payload(path: str) -> pa.NativeFile:
    files, at = fs.FileSystem.from_uri(path)
    return files.open_input_file(at)


def id_checksums(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of the ids in little-endian unsigned 32-bit form) of
    the documents with the given doc_ids, as the archive's files hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = (batch.column(n).to_pylist() for n in ("file", "width", "offset", "tokens"))
            sums = [zlib.crc32(read_ids(folder, *place).astype("<u4")) for place in zip(*places)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("tokens"),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # Each task reads one stretch of the payload, from front to back.
    return (find_documents(spark, folder, keys).repartitionByRange("start")
            .sortWithinPartitions("start")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


class ArchiveReader:
    """Access to single documents outside Spark, for a training loader."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.buckets = {r["bucket"]: r["file"] for r in spark.read.parquet(f"{folder}/buckets").collect()}
        self.count = spark.read.parquet(f"{folder}/buckets").first()["buckets"] if self.buckets else 1
        self.shards = {r["shard"]: (r["file"], r["width"])
                       for r in spark.read.parquet(f"{folder}/shards").collect()}

    def get(self, doc_id: int) -> np.ndarray | None:
        """A document's ids, or None if it is absent. Of rows that repeat a doc_id, the first."""
        digest = xxhash.xxh64_intdigest(struct.pack("<q", doc_id), KEY_SEED)
        signed = digest - (1 << 64) if digest >> 63 else digest
        name = self.buckets.get(signed % self.count)
        found = read_bucket(f"{self.folder}/index/{name}").find(np.array([doc_id])) if name else ()
        if not len(found):
            return None
        _, shard, offset, tokens = found[0].tolist()
        return read_ids(self.folder, *self.shards[shard], offset, tokens)
