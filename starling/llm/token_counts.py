"""Counting the tokens of texts of any length without encoding a huge text at once.

A text longer than a chunk is encoded in chunks that overlap, with offsets. Two neighbours are spliced
at a token that both have in their overlap. Byte-pair merges are local: a row of tokens is the
encoding of its text if each two neighbours in it are neighbours in an encoding of some stretch. Up to
the common token that holds in the first chunk, and from it on in the second, so the spliced row is the
encoding of the whole text, within words of any length too. If the chunks have no token in common,
the overlap is doubled. If it reaches half a chunk, the text is taken in chunks of twice the size.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField

from starling.llm.batches import with_text_columns
from starling.llm.tokens import count_memo, load_tokenizer, split_words

CHUNK_CHARS = 16_384
# Longer than any special token, so that none is cut by both chunks.
OVERLAP_CHARS = 64

# Start and end in the whole text, and id.
Token = tuple[int, int, int]


def encode_stretch(text: str, begin: int, end: int, path: str) -> list[Token]:
    """The tokens of text[begin:end]."""
    encoding = load_tokenizer(path).encode(text[begin:end], add_special_tokens=False)
    return [(begin + start, begin + stop, token)
            for (start, stop), token in zip(encoding.offsets, encoding.ids)]


def on_border(tokens: list[Token], at: int) -> bool:
    """Whether the token starts with a character, not amid the bytes of one."""
    return at == 0 or tokens[at - 1][1] <= tokens[at][0]


def splice(one: list[Token], other: list[Token], after: int) -> tuple[int, int] | None:
    """The positions of a token that both chunks have, past position `after` of the first chunk.
    Tokens at the end of the first chunk and the start of the second may be cut off."""
    first = bisect_right(one, other[0]) if other else len(one)
    places = {one[at]: at for at in range(max(first, after + 1), len(one) - 1) if on_border(one, at)}
    for at in range(1, len(other)):
        if other[at] in places and on_border(other, at):
            return places[other[at]], at
        if other[at][0] > one[-1][0]:
            break
    return None


def count_spliced(text: str, path: str, size: int = CHUNK_CHARS) -> int:
    """The number of tokens of a text that is encoded in overlapping chunks of `size` characters."""
    tokens, end = encode_stretch(text, 0, size, path), size
    total, counted, overlap = 0, 0, OVERLAP_CHARS
    while end < len(text):
        # The next chunk starts where a token does, so that even runs of one letter fall in step.
        at = bisect_right(tokens, end - overlap, key=lambda token: token[0]) - 1
        while at > counted and not on_border(tokens, at):
            at -= 1
        if at <= counted or overlap > size // 2:
            return count_spliced(text, path, 2 * size)
        begin = tokens[at][0]
        following = encode_stretch(text, begin, begin + size, path)
        common = splice(tokens, following, counted) if begin + size > end else None
        if common is None:
            overlap *= 2
            continue
        total += common[0] - counted
        tokens, counted, end, overlap = following, common[1], begin + size, OVERLAP_CHARS
    return total + len(tokens) - counted


def count_tokens(text: str, path: str, size: int = CHUNK_CHARS) -> int:
    """The number of tokens that the tokenizer file `path` gives for the whole text. Texts of at most
    `size` characters are encoded word by word, and each distinct word once."""
    if len(text) > size:
        return count_spliced(text, path, size)
    first, *rest = split_words(text)
    return (len(load_tokenizer(path).encode(first, add_special_tokens=False).ids)
            + sum(map(count_memo(path).__getitem__, rest)))


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048,
                      text: str = "text") -> DataFrame:
    """Append n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) to each row.

    Null and empty texts have 0 of both. All rows and other columns stay, repeated rows included; a
    column named like a new one is replaced. An empty table gives no rows.
    """
    def make():
        def score(texts: pa.Array) -> list:
            tokens = np.array([count_tokens(t, tokenizer) for t in texts.to_pylist()], np.int64)
            offsets = np.frombuffer(texts.buffers()[1], np.int64)
            sizes = np.diff(offsets[texts.offset:texts.offset + len(texts) + 1])
            return [sizes, tokens, tokens > limit]
        return score

    return with_text_columns(docs, make, [
        StructField("n_bytes", LongType()), StructField("n_tokens", LongType()),
        StructField("over_limit", BooleanType())], text)
