"""SentencePiece encoding of a batch of texts by matching all pieces in one suffix array.

A text is cut before each space that follows another character, which no piece crosses. The distinct
units of a batch are joined and their suffixes sorted. A binary search for every piece of the
vocabulary then gives all its occurrences: edges from where it starts to where it ends. The edges
are sorted by where they end within their unit and relaxed in that order: an edge is taken if the
piece before its start and its own piece are ones that byte-pair merging leaves side by side.
Exactly one edge into each position passes, so the last one taken in a unit leads back through its
encoding.

Runs of several spaces are left to the library, since their pieces all have the same rank.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField

from starling.llm.batches import with_text_columns
from starling.llm.tokens import MEMO_CHARS, MEMO_WORDS, split_words

SPACE = "▁"
KEY_BYTES = 32
NEVER = np.int64(1) << 60


class PieceModel:
    """A model's pieces, how merging builds them, and encoding and decoding with them."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = self.library.vocab_size()
        special = [self.library.is_byte(i) or self.library.is_control(i)
                   or self.library.is_unknown(i) or self.library.is_unused(i) for i in range(count)]
        names = [self.library.id_to_piece(i) for i in range(count)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]
                    and not (SPACE * 2 in name)}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.output = [name.replace(SPACE, " ").encode() for name in names]
        for byte, piece in enumerate(self.bytes):
            self.output[piece] = bytes([byte])
        # Rank 0 is for single characters; other pieces are merged in the order of their ranks.
        self.unknown = count
        merged = sorted((i for name, i in self.ids.items() if len(name) > 1),
                        key=lambda i: -self.library.get_score(i))
        self.rank = np.zeros(count + 1, np.int64)
        self.rank[merged] = np.arange(1, len(merged) + 1)
        self.left, self.right = np.full((2, count + 1), -1)
        pairs = {}
        for name, piece in self.ids.items():
            for cut in range(1, len(name)):
                one, other = self.ids.get(name[:cut]), self.ids.get(name[cut:])
                if one is not None and other is not None:
                    pairs[one * (count + 1) + other] = self.rank[piece]
            if len(name) > 1:
                self.left[piece], self.right[piece] = self._last_merge(name)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        usable = [(name.encode(), i) for name, i in self.ids.items()
                  if len(name) == 1 or self.left[i] >= 0]
        self.pieces = np.array([i for _, i in usable])
        self.lengths = np.array([len(name) for name, _ in usable])
        each = np.arange(len(usable)) * KEY_BYTES
        self.low = self._keys(b"".join(n.ljust(KEY_BYTES, b"\0") for n, _ in usable), each)
        self.high = self._keys(b"".join(n.ljust(KEY_BYTES, b"\xff") for n, _ in usable), each)
        self.memo: dict[str, bytes] = {}

    def _last_merge(self, name: str) -> tuple[int, int]:
        """The two pieces whose merge completes `name`, or -1 twice if merging never gives it."""
        parts = list(name)
        while len(parts) > 2:
            ranks = [self.rank[self.ids[a + b]] if a + b in self.ids else NEVER
                     for a, b in zip(parts, parts[1:])]
            at = int(np.argmin(ranks))
            if ranks[at] == NEVER:
                return -1, -1
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ids.get(parts[0], -1), self.ids.get(parts[1], -1)

    @staticmethod
    def _keys(data: bytes, starts: np.ndarray) -> list[np.ndarray]:
        """From each start, the next 32 bytes as four numbers that sort like them."""
        padded = np.frombuffer(data + b"\0" * KEY_BYTES, np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(padded, 8)
        return [np.ascontiguousarray(windows[starts + at]).view(">u8").ravel().astype(np.uint64)
                for at in range(0, KEY_BYTES, 8)]

    def stay_apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces gives these two pieces again. Their
        merges are undone from the last to the first; at no time may the pieces at the border
        have had a merge of their own that comes earlier."""
        out = np.zeros(len(one), bool)
        at, limit = np.arange(len(one)), np.full(len(one), NEVER)
        while len(at):
            keys = one * (self.unknown + 1) + other
            found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.where(self.pairs[found] == keys, self.pair_ranks[found], NEVER)
            a, b = self.rank[one], self.rank[other]
            fine = rank >= limit
            single = (a == 0) & (b == 0)
            out[at[fine & single]] = True
            go = fine & ~single
            undo_one = (a > b)[go]
            at, one, other, a, b = at[go], one[go], other[go], a[go], b[go]
            # Equal merges go from left to right.
            limit = np.where(undo_one, a, b + 1)
            one, other = (np.where(undo_one, self.right[one], one),
                          np.where(undo_one, other, self.left[other]))
        return out

    @staticmethod
    def _sorted(keys: list[np.ndarray]) -> np.ndarray:
        """The order of the suffixes with these keys. The first key settles most of it; only
        suffixes that share it are compared by the others."""
        order = np.argsort(keys[0])
        first = keys[0][order]
        same = first[1:] == first[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        among = order[tied]
        order[tied] = among[np.lexsort([key[among] for key in keys[:0:-1]] + [first[tied]])]
        return order

    def _edges(self, data: bytes, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of a piece. `heads` are the places where a
        character starts; no piece starts elsewhere."""
        keys = self._keys(data, heads)
        order = self._sorted(keys)
        suffixes, keys = heads[order], [key[order] for key in keys]

        def search(bounds: list[np.ndarray]) -> np.ndarray:
            low = np.zeros(len(self.pieces), np.int64)
            high = np.full(len(self.pieces), len(suffixes))
            while (low < high).any():
                middle = np.minimum((low + high) // 2, len(suffixes) - 1)
                less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
                for key, bound in zip(keys, bounds):
                    less |= same & (key[middle] < bound)
                    same &= key[middle] == bound
                live = low < high
                low = np.where(live & less, middle + 1, low)
                high = np.where(live & ~less, middle, high)
            return low

        first = search(self.low)
        counts = search(self.high) - first
        which = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        return suffixes[first[which] + nth], self.lengths[which], self.pieces[which]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """The ids of each unit, as little-endian 32-bit numbers."""
        texts = [unit.encode() for unit in units]
        data = b"\xff".join(texts)
        sizes = np.array([len(text) for text in texts])
        begins = np.cumsum(sizes + 1) - sizes - 1
        raw = np.frombuffer(data, np.uint8)
        heads = np.flatnonzero(((raw & 0xC0) != 0x80) & (raw != 0xFF))
        start, length, piece = self._edges(data, heads)
        # A character without a piece is an edge of its own.
        wide = 1 + (raw[heads] >= 0xC0) + (raw[heads] >= 0xE0).astype(int) + (raw[heads] >= 0xF0)
        known = np.zeros(len(data) + 1, np.int64)
        single = self.rank[piece] == 0
        known[start[single]] = 1
        lone = known[heads] == 0
        start = np.concatenate([start, heads[lone]])
        length = np.concatenate([length, wide[lone]])
        piece = np.concatenate([piece, np.full(lone.sum(), self.unknown)])

        end_in_unit = start + length - np.repeat(begins, sizes + 1)[start]
        order = np.argsort(end_in_unit, kind="stable")
        start, length, piece = start[order], length[order], piece[order]
        steps = np.flatnonzero(np.diff(end_in_unit[order], prepend=-1))
        last, back = np.full(len(data) + 2, -2), np.zeros(len(data) + 2, np.int64)
        last[begins] = -1
        for begin, end in zip(steps, np.append(steps[1:], len(start))):
            own, before = piece[begin:end], last[start[begin:end]]
            taken = before == -1
            maybe = np.flatnonzero(before >= 0)
            taken[maybe[self.stay_apart(before[maybe], own[maybe])]] = True
            stops = (start[begin:end] + length[begin:end])[taken]
            last[stops], back[stops] = own[taken], start[begin:end][taken]

        at, who, found = begins + sizes, np.arange(len(units)), []
        while len(who):
            found.append((who, last[at], back[at]))
            at = back[at]
            more = at > begins[who]
            at, who = at[more], who[more]
        who, ids, places = (np.concatenate(part[::-1]) for part in zip(*found))
        order = np.argsort(who, kind="stable")
        who, ids, places = who[order], ids[order], places[order]
        bounds = np.searchsorted(who, np.arange(len(units) + 1))
        flat = ids.astype("<i4").tobytes()
        out = [flat[4 * a:4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for number in np.unique(who[ids == self.unknown]).tolist():
            span = range(bounds[number], bounds[number + 1])
            spelled = []
            for i in span:
                stop = int(places[i + 1]) if i + 1 in span else int(begins[number] + sizes[number])
                spelled += ([self.bytes[b] for b in data[places[i]:stop]]
                            if ids[i] == self.unknown else [int(ids[i])])
            out[number] = np.array(spelled, "<i4").tobytes()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them."""
        parts = [split_words(text) if text else [] for text in texts]
        room, new = MEMO_WORDS - len(self.memo), list(set().union(*parts) - self.memo.keys())
        own = dict.fromkeys(new, b"")
        plain = [part for part in new if part and " " not in part and SPACE not in part]
        if plain:
            own.update(zip(plain, self.encode_units([SPACE + part for part in plain])))
        for part in new:
            if not own[part]:
                own[part] = np.array(self.library.encode(part), "<i4").tobytes()
        self.memo.update(own)
        out = [np.frombuffer(b"".join(map(self.memo.__getitem__, split)), "<i4")
               for split in parts]
        for place, part in enumerate(new):
            if place >= room or len(part) > MEMO_CHARS:
                del self.memo[part]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts before it."""
        joined = b"".join(map(self.output.__getitem__, ids.tolist()))
        return joined.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def with_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Append piece_ids, n_pieces and round_trip (decoding the ids gives the text again).

    `model` is the path of a byte-pair SentencePiece model. Null and empty texts have no pieces.
    A text that holds the model's own sign for a space comes back with a space there. Other
    columns stay; a column named like a new one is replaced.
    """
    def score(texts: pa.Array) -> list:
        pieces, rows = load_model(model), texts.to_pylist()
        ids = pieces.encode(rows)
        counts = np.array([len(i) for i in ids], np.int64)
        bounds = np.append(0, np.cumsum(counts)).astype(np.int32)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return [pa.ListArray.from_arrays(bounds, flat.astype(np.int32)), counts,
                [pieces.decode(i) == row for i, row in zip(ids, rows)]]

    return with_text_columns(docs, lambda: score, [
        StructField("piece_ids", ArrayType(IntegerType())), StructField("n_pieces", LongType()),
        StructField("round_trip", BooleanType())], text)
