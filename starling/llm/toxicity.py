"""Insults in texts, found by a support vector machine on a subsequence string kernel.

Two words are similar if they share many subsequences of three letters. A subsequence counts less
the wider it is spread, so inserted or changed characters lower the similarity only a little:
"st*upid" and "stuupid" stay close to "stupid". Letters set apart by single spaces are read as one
word.

The machine is fitted on labelled texts. Words that occur mostly in toxic ones are its positive
examples; words of clean ones are its negative examples, those most like an insult first. The
kernel is reduced to landmark words (Nyström), so the fitted machine is one weight for each
subsequence, and scoring a word is one weighted sum. A text scores as its worst word does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from starling.llm.batches import with_text_columns
from starling.llm.labelled import bounded_ids, fit_curve

DECAY = 0.7
LONGEST = 16
# Codes: 0 no letter, 1 to 26 a to z, 27 the start of a word, then letters beyond ASCII.
START = "{"
LETTERS = 40
LANDMARKS = 128
# Bounds of what is fitted on: labelled documents of each class, and words of each class.
SAMPLE_DOCUMENTS = 4000
POSITIVE_WORDS, NEGATIVE_WORDS = 400, 50_000
# A word is an example of an insult if chance would put it in toxic texts alone with a
# probability below e to the minus this.
EVIDENCE = 14
# As many clean words closest to each insult are negative examples from the start.
CLOSEST = 4
MEMO_WORDS = 300_000
# So many words are scored at once: 20 MB for the longest.
TOGETHER = 2000
COPY_KEYS, KEY_HASHES = 2, 6
SPELLED_OUT = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")

TRIPLES = {n: np.array(list(combinations(range(n), 3)), np.int64).reshape(-1, 3)
           for n in range(LONGEST + 1)}


def letter_codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of codes."""
    points = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.int64)
    codes = np.where((points > 96) & (points <= ord(START)), points - 96, 0)
    return np.where(points >= 0xC0, 28 + points % (LETTERS - 28), codes)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes and normalised weights of the subsequences of words of one length."""
    codes = letter_codes(words)
    at = TRIPLES[codes.shape[1]]
    a, b, c = (codes[:, at[:, i]] for i in range(3))
    weights = (DECAY ** (at[:, 2] - at[:, 0] + 1)) * ((a > 0) & (b > 0) & (c > 0))
    # One or two letters are too few to tell an insult.
    weights *= (((codes > 0) & (codes != 27)).sum(axis=1) > 2)[:, None]
    norm = np.sqrt((weights ** 2).sum(axis=1, keepdims=True))
    return (a * LETTERS + b) * LETTERS + c, weights / np.maximum(norm, 1e-9)


def score_words(words: list[str], model: np.ndarray) -> np.ndarray:
    """The machine's value for each word. A longer word scores as its best window does."""
    out = np.full(len(words), 0.0)
    groups: dict[int, list[tuple[int, str]]] = {}
    for number, word in enumerate(words):
        word = START + word
        for start in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2):
            part = word[start:start + LONGEST]
            if len(part) > 3 or start:
                groups.setdefault(len(part), []).append((number, part))
    for group in groups.values():
        for begin in range(0, len(group), TOGETHER):
            numbers, parts = zip(*group[begin:begin + TOGETHER])
            codes, weights = subsequences(list(parts))
            np.maximum.at(out, list(numbers), (model[codes] * weights).sum(axis=1))
    return out


class Landmarks:
    """Kernel feature vectors of a few words, one per column, with rows for the subsequences that
    occur in them."""

    def __init__(self, words: list[str]):
        found = [subsequences([(START + word)[:LONGEST]]) for word in words]
        self.codes = np.unique(np.concatenate([codes[0] for codes, _ in found]))
        # Subsequences that occur in no landmark share an empty last row.
        self.rows = np.full(LETTERS ** 3, len(self.codes))
        self.rows[self.codes] = np.arange(len(self.codes))
        self.features = np.zeros((len(self.codes) + 1, len(words)), np.float32)
        for number, (codes, weights) in enumerate(found):
            np.add.at(self.features[:, number], self.rows[codes[0]], weights[0])

    def products(self) -> np.ndarray:
        return self.features.T @ self.features

    def kernel(self, words: list[str]) -> np.ndarray:
        """Similarity of each word to each landmark."""
        found = (subsequences([(START + word)[:LONGEST]]) for word in words)
        return np.array([weights[0] @ self.features[self.rows[codes[0]]] for codes, weights in found])

    def combined(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of the landmarks, with an entry for every possible subsequence."""
        out = np.zeros(LETTERS ** 3)
        out[self.codes] = (self.features @ weights.astype(np.float32))[:-1]
        return out


def closest(toxic: list[str], clean: list[str]) -> list[str]:
    """The clean words most like each toxic word among those with the same beginning."""
    alike: dict[str, list[str]] = {}
    for word in clean:
        alike.setdefault(word[:3], []).append(word)
    found = []
    for word in toxic:
        near = alike.get(word[:3], [])
        order = np.argsort(-score_words(near, Landmarks([word]).combined(np.ones(1))), kind="stable")
        found += [near[i] for i in order[:CLOSEST]]
    return found


def fit_machine(toxic: list[str], clean: list[str], rounds: int = 8) -> np.ndarray:
    """Weights of the subsequences, scaled so that insults reach a value of 1.

    Every toxic word counts, however like a clean one it is: the clean words closest to it are
    examples and landmarks too, so the machine learns what parts them. Each round adds the clean
    words that score worst.
    """
    hard = list(dict.fromkeys(clean[:LANDMARKS] + closest(toxic, clean)))
    model = np.zeros(LETTERS ** 3)
    for _ in range(rounds):
        landmarks = Landmarks(toxic + hard[-8 * LANDMARKS:])
        values, vectors = np.linalg.eigh(landmarks.products())
        used = values > 1e-4
        root = vectors[:, used] / np.sqrt(values[used])
        rows = landmarks.kernel(toxic + hard) @ root
        sign = np.repeat([1.0, -1.0], [len(toxic), len(hard)])
        share = np.where(sign > 0, 0.5 / len(toxic), 0.5 / len(hard))
        rows = np.column_stack([rows, np.ones(len(rows))])
        weight = np.zeros(rows.shape[1])
        for _ in range(30):  # Newton steps for the squared hinge loss
            inside = sign * (rows @ weight) < 1
            held = rows[inside] * share[inside, None]
            weight = np.linalg.solve(held.T @ rows[inside] + 1e-4 * np.eye(len(weight)),
                                     held.T @ sign[inside])
        model = landmarks.combined(root @ weight[:-1])
        worst = np.argsort(-score_words(clean, model))[:LANDMARKS]
        hard = list(dict.fromkeys(hard + [clean[i] for i in worst]))
    # Insults lie at 1 with the constant added; without it, at 1 less the constant.
    return model / (1 - weight[-1])


def text_words(text: str) -> set[str]:
    """The distinct words of a text in lower case; spelled-out words count as one."""
    text = text.lower()
    words = set(text.split())
    words.update(found.replace(" ", "") for found in SPELLED_OUT.findall(text))
    return words


def worst_words(model: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to the value of each one's worst word, 0 without words."""
    known: dict[str, float] = {}

    def score(texts: pa.Array) -> np.ndarray:
        words = [text_words(text) for text in texts.to_pylist()]
        new = list(set().union(*words) - known.keys())
        if len(known) + len(new) > MEMO_WORDS:
            known.clear()
            new = list(set().union(*words))
        known.update(zip(new, score_words(new, model).tolist()))
        # Beyond the machine's margin of 1 all words are insults alike.
        return np.array([min(1.0, max(map(known.__getitem__, own), default=0.0))
                         for own in words])
    return score


def copy_keys(words: str) -> list[Column]:
    """Keys of a text's distinct words, each made of several independent minimum hashes. Two texts
    agree in a key once in 15,000 times if they have a fifth of all their words in common, once in
    64 times with half of them, and every other time with nine tenths."""
    def least(seed: int) -> Column:
        return F.array_min(F.transform(words, lambda word: F.xxhash64(word, F.lit(seed))))

    return [F.xxhash64(*(least(number * KEY_HASHES + i) for i in range(KEY_HASHES)))
            .alias(f"copy_key_{number}") for number in range(COPY_KEYS)]


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 sample: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, float, float]:
    """Fit the machine and its curve on at most `sample` documents of each class.

    `labels` has doc_id and toxic (1 or 0; other rows are ignored). Words are counted in Spark;
    only the bounded lists of example words and one value for each sampled text reach the driver.
    Without toxic examples the model finds nothing.
    """
    chosen = [bounded_ids(labels.where(F.col("toxic") == toxic), sample)
              .withColumn("toxic", F.lit(toxic)) for toxic in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    own = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    texts = texts.withColumn("own", own)
    # One text of each group of near copies is enough.
    single = texts.select("doc_id", "toxic", "own", *copy_keys("own"))
    for number in range(COPY_KEYS):
        # The smallest doc_id stays, so that every run fits the same model.
        first = F.min_by(F.struct(*single.columns), F.struct("doc_id", "toxic", F.xxhash64("own")))
        single = single.groupBy(f"copy_key_{number}").agg(first.alias("first")).select("first.*")
    words = (single.select("toxic", F.explode("own").alias("word")).where("length(word) > 2")
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")))
    share = single.agg(F.avg("toxic")).first()[0] or 0.5
    least = EVIDENCE / -math.log(min(share, 0.9))
    toxic = [row["word"] for row in words.where((F.col("bad") >= least) & (F.expr("bad >= 0.95 * all")))
             .orderBy(F.desc("bad"), "word").limit(POSITIVE_WORDS).collect()]
    clean = [row["word"] for row in words.where("bad < 0.5 * all")
             .orderBy(F.desc("all"), "word").limit(NEGATIVE_WORDS).collect()]
    if not toxic or not clean:
        return np.zeros(LETTERS ** 3), 0.0, -5.0
    model = fit_machine(toxic, clean)
    seen = with_text_columns(texts.select("text", "toxic"), lambda: lambda t, f=worst_words(model): [f(t)],
                             [StructField("value", DoubleType())]).select("value", "toxic")
    seen = seen.toPandas()
    rows = np.column_stack([seen["value"], np.ones(len(seen))])
    return model, *fit_curve(rows, seen["toxic"].to_numpy()).tolist()


def with_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                  only_clean: bool = False) -> DataFrame:
    """Append score (0 to 1, higher: more likely toxic) and predicted (1 from `threshold` on).

    Null and empty texts score as a text without insults. Other columns stay; a column named
    like a new one is replaced. With `only_clean`, texts predicted toxic are left out.
    """
    model, slope, offset = fit_toxicity(docs, labels)

    def make():
        worst = worst_words(model)

        def score(texts: pa.Array) -> list:
            chance = 1 / (1 + np.exp(-np.clip(slope * worst(texts) + offset, -30, 30)))
            return [chance, (chance >= threshold).astype(np.int32)]
        return score

    return with_text_columns(docs, make, [StructField("score", DoubleType()),
                                          StructField("predicted", IntegerType())],
                             keep=(lambda made: pa.array(made[1] == 0)) if only_clean else None)
