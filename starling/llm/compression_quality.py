"""Text quality by how well examples of good and bad text help to compress a document.

Two Zstandard dictionaries hold labelled text, one good and one bad. Each passage of a document is
compressed with either. The dictionary more like the passage saves more bytes, so the difference
of the two sizes, relative to the passage, tells which kind it is. How far a passage shrinks at
all tells repeated text from prose. A logistic curve turns both into a probability.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from starling.llm.batches import with_text_columns
from starling.llm.labelled import bounded_ids, fit_curve

# At most this many documents of each class are fitted on, by one passage each.
SAMPLE_DOCUMENTS = 2000
PASSAGE_BYTES = 2048
DICTIONARY_BYTES = 112_640
LEVEL = 3


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_AUTO)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def compression_features(text: bytes, good: bytes, bad: bytes) -> tuple[float, float]:
    """The difference of the compressed sizes over their sum, and the smaller size over the
    length, both over all passages of the text. An empty text has (0, 0)."""
    with_good = with_bad = 0
    for start in range(0, len(text), PASSAGE_BYTES):
        passage = text[start:start + PASSAGE_BYTES]
        with_good += len(compressor(good).compress(passage))
        with_bad += len(compressor(bad).compress(passage))
    if not text:
        return 0.0, 0.0
    return (with_bad - with_good) / (with_bad + with_good), min(with_good, with_bad) / len(text)


def design(features: np.ndarray) -> np.ndarray:
    """Columns of the logistic curve: both features, their squares and product, and a constant."""
    a, b = np.asarray(features, float).reshape(-1, 2).T * np.array([[10.0], [3.0]])
    return np.column_stack([a, b, a * a, b * b, a * b, np.ones(len(a))])


def fit_quality(docs: DataFrame, labels: DataFrame,
                sample: int = SAMPLE_DOCUMENTS) -> tuple[bytes, bytes, np.ndarray] | None:
    """Dictionaries of good and bad text and the curve, or None if a class has no text.

    Half of the sampled documents fill the dictionaries, half set the curve. `labels` has doc_id
    and quality (1 or 0; other rows are ignored). From each sampled document comes one passage,
    picked by a hash from all over it.
    """
    chosen = [bounded_ids(labels.where(F.col("quality") == kind), sample)
              .withColumn("quality", F.lit(kind)) for kind in (0, 1)]
    size = PASSAGE_BYTES
    start = F.expr(f"1 + {size} * pmod(xxhash64(doc_id), cast(ceil(length(text) / {size}) as int))")
    rows = (docs.select("doc_id", "text").where("length(text) > 0")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select("doc_id", "quality", F.substring("text", start.cast("int"), F.lit(size))
                    .alias("passage")).orderBy("doc_id").toPandas())
    texts = [passage.encode() for passage in rows["passage"]]
    kinds = rows["quality"].to_numpy()
    if len(set(kinds.tolist())) < 2:
        return None
    good, bad = (b"".join(t[:512] for t in [t for t, k in zip(texts, kinds) if k == kind][::2])
                 [-DICTIONARY_BYTES:] for kind in (1, 0))
    features = [compression_features(text, good, bad) for text in texts]
    rest = np.ones(len(texts), bool)
    for kind in (0, 1):
        rest[np.flatnonzero(kinds == kind)[::2]] = False
    if len(set(kinds[rest].tolist())) < 2:
        rest[:] = True
    return good, bad, fit_curve(design(np.array(features)[rest]), kinds[rest])


def with_compression_quality(docs: DataFrame, labels: DataFrame,
                             threshold: float = 0.3) -> DataFrame:
    """Append score (0 to 1, higher: more likely good) and predicted (1 from `threshold` on).

    Null and empty texts get score 0. Without labelled text of both classes all other texts get
    0.5. Other columns stay; a column named like a new one is replaced.
    """
    model = fit_quality(docs, labels)

    def score(texts: pa.Array) -> list:
        texts = texts.cast(pa.large_binary()).to_pylist()
        chance = np.full(len(texts), 0.5)
        if model:
            good, bad, weight = model
            rows = design(np.array([compression_features(t, good, bad) for t in texts]))
            chance = 1 / (1 + np.exp(-np.clip(rows @ weight, -30, 30)))
        chance[[not text for text in texts]] = 0.0
        return [chance, (chance >= threshold).astype(np.int32)]

    return with_text_columns(docs, lambda: score, [StructField("score", DoubleType()),
                                                   StructField("predicted", IntegerType())])
