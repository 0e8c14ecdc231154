"""Packing tokenised documents into training sequences of balanced attention cost.

Each task packs its own documents in groups of about a million tokens. A group of T tokens gets
T // length full sequences, and the rest goes to sequences whose sizes are the powers of two
that add up to it, which training pads no further. So no position is padded.

Within a group, documents are taken from the longest down. Each goes to the sequence of lowest
cost so far that still has room for it; the cost of a piece is linear in its tokens plus a
quadratic attention term. Documents longer than a sequence are first cut into full sequences.
What fits nowhere whole is cut to fill the room that is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starling.llm.batches import slices, texts_of
from starling.llm.tokens import text_ids

END_ID = 1
GROUP_TOKENS = 1 << 20
SEQUENCES_PER_TASK = 1 << 33

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")


def sequence_sizes(tokens: int, length: int) -> np.ndarray:
    """Sizes of the sequences that hold `tokens` without padding."""
    rest = tokens % length
    powers = [1 << bit for bit in range(rest.bit_length())[::-1] if rest >> bit & 1]
    return np.array([length] * (tokens // length) + powers, np.int64)


def pack(sizes: np.ndarray, length: int, quadratic: float) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of documents with `sizes` tokens: rows of (document, start, tokens, sequence,
    offset), and the size of each sequence. `quadratic` weighs a piece's squared tokens
    against its tokens."""
    room = sequence_sizes(int(sizes.sum()), length)
    size, cost, pieces = room.copy(), np.zeros(len(room)), []

    def place(doc: int, start: int, tokens: int, at: int) -> None:
        pieces.append((doc, start, tokens, at, size[at] - room[at]))
        room[at] -= tokens
        cost[at] += tokens + quadratic * tokens * tokens

    full = 0
    for doc in np.flatnonzero(sizes >= length):
        for start in range(0, int(sizes[doc]) - length + 1, length):
            place(doc, start, length, full)
            full += 1
    uncut = sizes % length
    waiting = []
    for doc in np.argsort(-uncut, kind="stable"):
        tokens = int(uncut[doc])
        if not tokens:
            break
        at = int(np.where(room >= tokens, cost, np.inf).argmin())
        if room[at] >= tokens:
            place(doc, int(sizes[doc]) - tokens, tokens, at)
        else:
            waiting.append((doc, tokens))
    gaps = iter(np.flatnonzero(room))
    at = next(gaps, None)
    for doc, tokens in waiting:
        while tokens:
            if not room[at]:
                at = next(gaps)
            part = min(tokens, int(room[at]))
            place(doc, int(sizes[doc]) - tokens, part, at)
            tokens -= part
    return np.array(pieces, np.int64).reshape(-1, 5), size


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048,
                   quadratic: float = 1 / 4096, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents in sequences of at most `length` tokens.

    A document is its ids by the tokenizer file `tokenizer`, then `end_id`; a null or empty text
    is `end_id` alone. Repeated rows are packed as often as they occur. Only doc_id and text are
    read. One row per piece: where it starts in its document, its tokens, the checksum of its
    ids, and its place in the sequence. An empty table gives no rows.
    """
    if length & (length - 1):
        raise ValueError("the sequence length must be a power of two")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        tokens = 0

        def packed() -> pa.RecordBatch:
            sizes = np.array([len(ids) // 4 for ids in held], np.int64)
            pieces, size = pack(sizes, length, quadratic)
            doc, start, count, at, offset = pieces.T
            crc = [zlib.crc32(memoryview(held[d])[4 * s:4 * (s + n)])
                   for d, s, n in zip(doc.tolist(), start.tolist(), count.tolist())]
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), pa.array(start),
                 pa.array(count), pa.array(crc, pa.int64()), pa.array(sizes[doc]),
                 pa.array(at + next_id), pa.array(offset), pa.array(size[at])],
                names=[c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, text in zip(part.column("doc_id").to_pylist(),
                                        texts_of(part, "text").to_pylist()):
                    doc_ids.append(doc_id)
                    held.append(text_ids(text, tokenizer) + end)
                    tokens += len(held[-1]) // 4
                    if tokens >= GROUP_TOKENS:
                        out = packed()
                        yield out
                        next_id += tokens // length + length.bit_length()
                        doc_ids, held, tokens = [], [], 0
        if held:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
