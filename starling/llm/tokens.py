"""Tokenizer files loaded once per worker, with a memo of the words already encoded.

The byte-level and word-end BPE tokenizers both split a text before a single space between two
non-blank characters, whatever surrounds it. Words on either side are then encoded on their
own, so each distinct word needs the library once per worker.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

# A single space with non-blank neighbours: no token and no rule of the tokenizers crosses it.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
BLANKS = re.compile(r"\s |\s\s|\A\s|\s\Z")
# Blanks that byte-level BPE takes as one piece: all but the last of a longer run, or a text's end.
# Python counts the separators \x1c to \x1f as blanks, the tokenizer doesn't.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{2,}(?=[^\S\x1c-\x1f][\S\x1c-\x1f])|[^\S\x1c-\x1f]{2,}\Z")
# Text with none of these has no long blanks; looking for them is faster than the pattern.
BLANK_PAIRS = ["  ", "\n\n", " \n", "\n ", *"\t\r\v\f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000",
               *map(chr, range(0x2000, 0x200b))]
# How byte-level BPE splits a text before merging, as the rank files need it.
BYTE_LEVEL_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                      r"""|\s+(?!\S)|\s+""")
# They take about 70 MB, which a worker keeps from one task to the next.
MEMO_WORDS = 300_000
MEMO_CHARS = 48


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file `name` in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """A tokenizer of the `tokenizers` library; it runs in the task's own thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def split_words(text: str) -> list[str]:
    """The parts of a text between boundary spaces; joined by single spaces they give it back."""
    return BOUNDARY.split(text) if BLANKS.search(text) else text.split(" ")


class WordMemo(dict):
    """Word to encoded form. It stops growing at a fixed number of words, so memory is bounded;
    the words seen first are the frequent ones."""

    def __init__(self, encode: Callable[[str], object]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str):
        value = self.encode(word)
        if len(self) < MEMO_WORDS and len(word) <= MEMO_CHARS:
            self[word] = value
        return value


@lru_cache(maxsize=4)
def rank_encoder(path: str) -> Callable[[str], list[int]] | None:
    """A faster encoder for words without special tokens, from the rank file that lies beside a
    byte-level tokenizer file under the same name. It gives the same ids for ASCII text and for
    letters of any script; None without such a file."""
    ranks_path = os.path.splitext(path)[0] + ".tiktoken"
    if not os.path.exists(ranks_path):
        return None
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary


def as_bytes(ids: list[int]) -> bytes:
    """Ids in little-endian unsigned 32-bit form."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=4)
def id_memo(path: str) -> WordMemo:
    """Words with the blank before them, which is a space unless they start with a line break, as
    their ids in little-endian unsigned 32-bit form."""
    any_word, plain = load_tokenizer(path).encode, rank_encoder(path)

    def encode(word: str) -> bytes:
        spaced = word if word.startswith("\n") else " " + word
        if plain and (word.isascii() and "<|" not in word or word.isalpha()):
            ids = plain(spaced)
        else:
            ids = any_word(spaced, add_special_tokens=False).ids
        return as_bytes(ids)

    return WordMemo(encode)


@lru_cache(maxsize=4)
def count_memo(path: str) -> WordMemo:
    """Words that follow a space, as their number of tokens."""
    encode = load_tokenizer(path).encode
    return WordMemo(lambda word: len(encode(" " + word, add_special_tokens=False).ids))


def text_ids(text: str, path: str) -> bytes:
    """A text's ids as the byte-level tokenizer gives them, in little-endian unsigned 32-bit form."""
    encode, known = load_tokenizer(path).encode, id_memo(path).__getitem__

    def alone(part: str) -> bytes:
        return as_bytes(encode(part, add_special_tokens=False).ids)

    if "<|" in text:  # a special token may end a run of blanks
        return alone(text)
    out, at = [], 0
    long_blanks = LONG_BLANKS.finditer(text) if any(map(text.__contains__, BLANK_PAIRS)) else ()
    for blanks in [*long_blanks, None]:
        first, *rest = text[at:blanks.start() if blanks else None].replace("\n", " \n").split(" ")
        out += [alone(first), *map(known, rest)]
        if blanks:
            out.append(alone(blanks.group()))
            at = blanks.end()
    return b"".join(out)
