"""Rules that keep or reject documents by how their text reads.

Two kinds of rule apply to every document:

- Counts within the text: too few words, or too many words in passages the text repeats.
- A log-likelihood ratio of hashed n-grams. One multinomial is estimated from trusted documents,
  the other from all texts of the corpus. The ratio of a document, divided by
  its number of n-grams, tells whether it reads more like trusted text or like the rest. A fixed
  threshold decides, so a document's verdict never depends on chance.

The n-grams are the byte trigrams of a text. They are hashed into a fixed number of buckets, so the two models
stay small (a row per bucket) whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from starling.llm.batches import slices, texts_of, with_text_columns
from starling.llm.labelled import bounded_ids
from starling.llm.words import NOT_BLANK, SpanHashes, find_words, per_text, text_bytes

BUCKETS = 1 << 15
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[*b"#*$%&|<>"]] = True
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_RATIO = -0.5
TRUSTED_DOCUMENTS = 20_000

FIELDS = [StructField(name, LongType()) for name in
          ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
    StructField("base_failed", BooleanType()), StructField("log_ratio", DoubleType()),
    StructField("kept", BooleanType())]


def trigram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and text number of every three bytes in a row within one text."""
    wide = data.astype(np.uint32)
    joined = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) if len(data) > 2 else wide[:0]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    within = text[:len(joined)] == text[2:2 + len(joined)]
    buckets = (joined * np.uint32(2654435761)) >> np.uint32(17)
    return buckets[within].astype(np.int64), text[:len(joined)][within]


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts, repeats included. Each task adds up its own
    texts first, so at most a row for each bucket and task is moved."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, _ = trigram_buckets(*text_bytes(texts_of(part, "text")))
                found += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])],
                                         names=["bucket", "found"])

    rows = (docs.select("text").mapInArrow(run, "bucket long, found long")
            .groupBy("bucket").agg(F.sum("found").alias("found")).toPandas())
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"]] = rows["found"]
    return counts


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """The logarithm of trusted over raw probability for each bucket, with add-one smoothing.
    Without trusted text every ratio is 0, and the rule rejects nothing."""
    if not trusted.any():
        return np.zeros(BUCKETS)
    return (np.log((trusted + 1) / (trusted.sum() + BUCKETS))
            - np.log((raw + 1) / (raw.sum() + BUCKETS)))


def repeats(groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether an equal key occurs anywhere else in its group, and earlier."""
    order = np.lexsort((keys, groups))
    same = (keys[order][1:] == keys[order][:-1]) & (groups[order][1:] == groups[order][:-1])
    earlier, anywhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return anywhere, earlier


def text_counts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated five-word
    windows of each text."""
    count = len(bounds) - 1
    hashes = SpanHashes(data)
    words = find_words(data, bounds, NOT_BLANK, hashes)
    text = np.repeat(np.arange(count), np.diff(bounds))
    letters = NOT_BLANK[data] & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((data[line_ends - 1] == 10) if len(data) else 0)
    filled = (np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts))
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = text[line_starts]
    _, repeated_line = repeats(line_text, hashes.of(line_starts, line_ends))

    at, keys = words.windows(5)
    again = at[repeats(words.text[at], keys)[0]]
    covered = np.zeros(len(words.starts) + 5, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + 5, -1)
    covered = np.cumsum(covered)[:len(words.starts)] > 0
    return [np.diff(words.first), per_text(text[letters], count),
            per_text(text[SYMBOLS[data]], count), per_text(line_text[repeated_line], count),
            per_text(words.text[covered], count)]


def rule_columns(ratios: np.ndarray, least_ratio: float) -> Callable[[pa.Array], list]:
    def score(texts: pa.Array) -> list:
        data, bounds = text_bytes(texts)
        counts = text_counts(data, bounds)
        words, repeated = counts[0], counts[4]
        failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
        buckets, text = trigram_buckets(data, bounds)
        grams = np.bincount(text, minlength=len(texts))
        ratio = np.bincount(text, ratios[buckets], len(texts)) / np.maximum(grams, 1)
        return [*counts, failed, ratio, ~failed & (ratio >= least_ratio)]
    return score


def with_quality_rules(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO,
                       trusted_documents: int = TRUSTED_DOCUMENTS,
                       only_kept: bool = False) -> DataFrame:
    """Append the counts, the ratio and the verdict `kept` to every row of documents.

    `trusted` holds the doc_id of documents known to be good. Their multinomial is estimated from
    at most `trusted_documents` of them, chosen by a hash of the id; the raw one from all texts.
    Ids that are null or missing from the documents have no effect. A null text counts as empty,
    has no words and is rejected. Other columns stay; a column named like a new one is replaced.
    With `only_kept`, rejected rows are left out.
    """
    known = bounded_ids(trusted, trusted_documents)
    ratios = log_ratios(ngram_counts(docs.join(F.broadcast(known), "doc_id", "left_semi")),
                        ngram_counts(docs))
    return with_text_columns(docs, lambda: rule_columns(ratios, least_ratio), FIELDS,
                             keep=(lambda made: pa.array(made[-1])) if only_kept else None)
