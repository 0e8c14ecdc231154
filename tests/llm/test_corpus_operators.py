"""Corpus operators against brute force, exact round trips and held-out accuracy.

The texts, insults and crawl records are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import sys
import zlib
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starling.llm import (compression_quality, license_scan, near_duplicates, packing,
                          piece_matching, quality_rules, revisits, token_counts, tokens, top_k_search,
                          toxicity)

ODD_TEXTS = [None, "", " ", "a", "a  b", "\n\nx \r\ny", "é 漢字 😀 <|endoftext|> x", "word " * 9000,
             "unbroken" * 3000, "same text here twice over", "same text here twice over"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with columns whose names clash with what the operators append."""
    rows = [(i, t, "x", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, N_words string")


def prose(rng: random.Random, words: int) -> list[str]:
    return [rng.choice("amber birch cedar delta ember fjord grove heath inlet".split())
            + str(rng.randrange(300)) for _ in range(words)]


def test_packing_covers_every_token_once_without_padding(odd_docs):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    encode = tokens.load_tokenizer(path).encode
    for number, text in enumerate(ODD_TEXTS):
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(pieces[number], key=lambda r: r.start):
            part = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0


def test_packing_balances_cost():
    sizes = np.random.default_rng(0).integers(1, 2000, 2000)
    pieces, size = packing.pack(sizes, 2048, 1 / 4096)
    cost = np.bincount(pieces[:, 3], pieces[:, 2] + pieces[:, 2] ** 2 / 4096)[size == 2048]
    assert pieces[:, 2].sum() == sizes.sum() and cost.std() / cost.mean() < 0.2


@pytest.mark.parametrize("size", [30, 200, 16_384])
def test_chunked_token_counts_equal_those_of_the_whole_text(size):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + [
        "".join(rng.choice(" \n\t'abZé漢1!́") for _ in range(300)) for _ in range(100)]
    for text in texts:
        whole = tokens.load_tokenizer(path).encode(text, add_special_tokens=False)
        assert token_counts.count_tokens(text, path, size) == len(whole.ids)


@pytest.mark.parametrize("text", ["unbroken" * 9000, "a" * 50_000, "é漢" * 20_000, "it's <|endoftext|>" * 4000,
                                  "words and more words " * 3000 + " " * 3000 + "end"])
def test_huge_texts_are_encoded_in_bounded_chunks(monkeypatch, text):
    path, lengths = tokens.tokenizer_path("word_bpe_49k.json"), []
    encode = token_counts.encode_stretch

    def noted(text, begin, end, path):
        lengths.append(min(end, len(text)) - begin)
        return encode(text, begin, end, path)

    monkeypatch.setattr(token_counts, "encode_stretch", noted)
    found = token_counts.count_tokens(text, path, 8192)
    assert found == len(tokens.load_tokenizer(path).encode(text, add_special_tokens=False).ids)
    # The run of blanks has no tokens, so overlaps widen there and some text is encoded again.
    assert max(lengths) <= 8192 and sum(lengths) < (1.5 if "  " in text else 1.2) * len(text)


def test_remembered_words_take_bounded_memory():
    memo = tokens.WordMemo(lambda word: tokens.as_bytes([1, 2, 3]))
    for number in range(500_000):
        assert len(memo[f"word{number}"]) == 12
    assert sys.getsizeof(memo) + sum(sys.getsizeof(w) + sys.getsizeof(ids) for w, ids in memo.items()) < 50e6


def test_token_count_columns(odd_docs):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    encode = tokens.load_tokenizer(path).encode
    rows = token_counts.with_token_counts(odd_docs, path, limit=3).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        count = len(encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((row.text or "").encode()), count, count > 3)
    assert token_counts.with_token_counts(odd_docs.limit(0), path).isEmpty()


def test_near_duplicate_classes_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [prose(rng, n) for n in (3, 40, 120, 300)] + [[]]
    for _ in range(120):
        copy = list(rng.choice(texts[1:4]))
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(99))
        texts.append(copy)
    texts += [["again"] * 200, ["again"] * 220, ["again"] * 900]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (None, "no id")]
    sets = [Counter(tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = sum((sets[a] & sets[b]).values())
            if shared >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - shared):
                one, other = sorted((root[a], root[b]))
                root = [one if r == other else r for r in root]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(frame).collect()}
    assert found == {**dict(enumerate(root)), 900: 4}
    assert near_duplicates.duplicate_classes(frame.limit(0)).count() == 0


def test_large_group_of_near_copies_is_found(spark):
    """Copies with random changes, most pairs of which lie between 0.65 and 0.85. Even with far fewer
    leaders than members, the documents with a link are in their class, and no document is in a
    class without one."""
    rng = random.Random(8)
    origin = prose(rng, 400)
    texts = [origin] + [[f"x{rng.randrange(10**9)}" if rng.random() < share else w for w in origin]
                        for share in (rng.uniform(0.01, 0.05) for _ in range(300))]
    sets = [Counter(tuple(t[i:i + 5]) for i in range(396)) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a)
             if (both := sum((sets[a] & sets[b]).values())) >= 0.8 * (792 - both)]
    linked = {i for pair in links for i in pair}
    root = list(range(len(texts)))
    for a, b in links:
        one, other = sorted((root[a], root[b]))
        root = [one if r == other else r for r in root]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for leaders, least in ((2, 0.98), (8, 0.98), (None, 0.98)):
        found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(frame, leaders).collect()}
        assert len(linked) > 50 and sum(found[i] == root[i] for i in linked) >= least * len(linked)
        assert all(found[i] == i for i in root if i not in linked)


def test_large_buckets_make_few_joined_pairs(spark, monkeypatch):
    """Copies too far apart to be linked meet in large buckets. All are compared, but few as joined rows."""
    rng = random.Random(9)
    origin = prose(rng, 400)
    texts = []
    for _ in range(300):  # eight changed words leave two copies a similarity of about 0.7
        changed = set(rng.sample(range(400), 8))
        texts.append(" ".join(f"x{rng.randrange(10**9)}" if i in changed else w for i, w in enumerate(origin)))
    joined, may_be_similar = [], near_duplicates.may_be_similar

    def counted(pairs, features):
        joined.append(pairs.count())
        return may_be_similar(pairs, features)

    monkeypatch.setattr(near_duplicates, "may_be_similar", counted)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert near_duplicates.duplicate_classes(frame, leaders=4).count() == 300
    assert sum(joined) < 300 * 32


@pytest.mark.parametrize("step", [0, 1, 6])
def test_blocks_hold_every_pair_between_groups(spark, step):
    """Documents with equal sketches: whatever the size of the blocks, all groups with similar documents
    are joined, by similar documents of different groups only. A block gives fewer links than documents.
    Texts begin `step` words after each other, so with 6 only neighbours are similar; between 19 and 20
    lies a gap."""
    starts = [i * step + (i >= 20) * 200 for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join(f"w{at}" for at in range(start, start + 104)))
                                  for i, start in enumerate(starts)], "doc_id long, text string")
    features = spark.range(40).selectExpr("id AS doc_id", "100L AS size", "array_repeat(7L, 24) AS sketch")
    members = features.selectExpr("doc_id", "explode(array(1L, 2L)) AS band", "40L AS members")
    groups = spark.createDataFrame([(i, 0) for i in range(1, 15)] + [(31, 30)], "node long, component long")
    group = [0] * 15 + list(range(15, 31)) + [30] + list(range(32, 40))

    def shared(a, b):
        return max(0, 100 - abs(starts[a] - starts[b]))

    similar = {(a, b) for a in range(40) for b in range(a + 1, 40)
               if group[a] != group[b] and shared(a, b) >= 0.8 * (200 - shared(a, b))}

    def joined(links):
        classes = list(group)
        for a, b in links:
            least, most = sorted((classes[a], classes[b]))
            classes = [least if c == most else c for c in classes]
        return classes

    for block in (3, 1000):
        found = [tuple(r) for r in near_duplicates.similar_in_blocks(members, groups, features, docs, block).collect()]
        assert len(set(found)) == len(found) and set(found) <= similar
        assert joined(found) == joined(similar)
    assert len(found) < 2 * 40  # one block for each of two buckets


def test_license_phrases_equal_brute_force(spark, odd_docs):
    rng = random.Random(3)
    words = "MIT license, apache general public License é under the released".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(400)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in license_scan.with_licenses(frame).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.text.lower())
        places = [(i, label) for phrase, label in license_scan.PHRASES.items()
                  for i in range(len(own)) if own[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(own), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
    assert license_scan.with_licenses(odd_docs).count() == len(ODD_TEXTS)


def labels_of(*texts: str) -> list[str]:
    return license_scan.LicenseScanner()(pa.array(texts, pa.large_string()))[5].to_pylist()


def test_licenses_of_one_family_are_told_apart():
    codes = list(license_scan.CREATIVE_COMMONS)
    names = list(license_scan.CREATIVE_COMMONS.values())
    for form in ("This work is licensed under a Creative Commons {} 4.0 International License.",
                 "It is licensed under a Creative Commons {}, 4.0 International License, by us"):
        assert labels_of(*(form.format(name) for name in names)) == [f"cc-{code}" for code in codes]
    assert labels_of(*(f"text licensed under CC {c.upper()} 4.0 here" for c in codes)) == [f"cc-{c}" for c in codes]
    assert labels_of(
        "subject to the terms of the Eclipse Public License, v. 2.0",
        "made available under the terms of the Eclipse Public License v2.0 or v. 2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "attribution is due to all who share alike", "") == ["epl", "epl", "mpl", "gpl,lgpl", "agpl,gpl", "", ""]


def test_covered_templates_equal_brute_force():
    """A notice with words left out is labelled if the rest, in runs of three words or more, covers
    enough of it and holds its telling words."""
    rng = random.Random(12)
    telling = set(license_scan.TELLING.split())
    label, notice = next(t for t in license_scan.TEMPLATES if t[0] == "isc")
    words = re.findall(r"[a-z0-9]+", notice.lower())
    texts, expected = [], []
    for _ in range(200):
        start, length = rng.randrange(len(words)), rng.randrange(1, 20)
        text = words[:start] + ["zebra"] * rng.randrange(1, 5) + words[start + length:]
        runs = [n for n in (start, max(0, len(words) - start - length)) if n >= license_scan.LEAST_RUN]
        texts.append(" ".join(text))
        expected.append(label if sum(runs) / len(words) >= license_scan.LEAST_COVER else "")
    assert not telling & set(words) and labels_of(*texts) == expected and len(set(expected)) == 2


def test_piece_ids_equal_the_library_and_decode(odd_docs):
    path = tokens.tokenizer_path("piece_bpe_32k.model")
    library = piece_matching.load_model(path).library
    for row in piece_matching.with_pieces(odd_docs, path).collect():
        assert row.piece_ids == library.encode(row.text or "") and row.round_trip


def test_classifiers_on_held_out_documents(spark, small):
    """Accuracy on labels that weren't learnt from, and defined results without labels."""
    folder = os.path.join(os.path.dirname(small), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    asked = docs.join(labels.where(out), "doc_id")
    for operator, label in ((toxicity.with_toxicity, "toxic"),
                            (compression_quality.with_compression_quality, "quality")):
        scored = operator(asked.union(docs.join(labels.where(~out), "doc_id")), labels.where(~out))
        right = scored.where(out).agg(F.avg((F.col(label) == F.col("predicted")).cast("int")))
        assert right.first()[0] > 0.9
        nothing = operator(docs.limit(5), labels.limit(0))
        assert nothing.where("score between 0 and 1").count() == 5


def found_insults(spark, insults: list[str], clean: list[str]) -> tuple[dict, dict]:
    """Predicted and true labels of made-up texts of short random words, 80 of them with an
    insult; each of the clean words stands in a single text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdegilmnoprstu", k=6)) for _ in range(2000)]
    rows = [(i, " ".join(rng.sample(words, 30) + [insults[i % len(insults)]] * (i < 80)),
             int(i < 80)) for i in range(200)]
    rows += [(200 + i, " ".join(rng.sample(words, 5) + [w]), 0) for i, w in enumerate(clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    out = toxicity.with_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
    return {r.doc_id: r.predicted for r in out}, {i: toxic for i, _, toxic in rows}


def test_insults_like_a_clean_word_are_found(spark):
    predicted, expected = found_insults(spark, ["morons", "clowns"], ["moronsy", "clownss"])
    assert predicted == expected


def test_texts_that_share_one_long_word_are_no_copies(spark):
    predicted, expected = found_insults(spark, ["worthless"], [])
    assert predicted == expected


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k_search.top_k(frame.where("vec_id % 50 = 0"), frame, 10).collect()
    whole = np.floor(vectors * 1024).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


def test_quality_counts_equal_brute_force(spark, odd_docs):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é\n#|漢 ", k=rng.randrange(150))) for _ in range(400)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.with_quality_rules(frame, frame.limit(0)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        lines = [line for line in row.text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text)),
            len(lines) - len(set(lines)), len(covered))
    assert quality_rules.with_quality_rules(odd_docs, odd_docs).count() == len(ODD_TEXTS)


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    def record(number, url, day, kind, etag, status=200, **more):
        return (number, url, datetime(2024, 1, day) if day else None, kind, status,
                {"etag": etag, **more})

    rows = [record(1, "http://www.A.test:80/x/", 1, "response", "v1", age="1", server="s"),
            record(2, "https://a.test/x#top", 2, "revisit", "v1", age="2", **{"content-type": "z"}),
            record(3, "a.test/x", 3, "response", "v2"), record(4, "a.test/x", 3, "revisit", "v1"),
            record(5, "a.test/x", 4, "response", "v3", 500), record(6, "a.test/x", 5, "revisit", "v2"),
            record(7, "b.test", 1, "revisit", "v1"), record(8, None, 1, "revisit", "v1"),
            record(9, "a.test/x", None, "revisit", "v1")]
    frame = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, "
                                  "record_type string, status int, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve_revisits(frame).collect()}
    assert revisits.resolve_revisits(frame.union(frame)).count() == len(found)
    assert {k: (r.base_id, r.outcome) for k, r in found.items()} == {
        2: (1, "resolved"), 4: (3, "validator differs"), 6: (3, "resolved"),
        7: (None, "no response"), 8: (None, "no response"), 9: (None, "no response")}
    assert found[2].headers == {"etag": "v1", "age": "2", "server": "s"}


def test_pipeline_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    """Every stage on odd rows, with columns named like those that the operators add."""
    rng = random.Random(9)
    clean = [" ".join(prose(rng, 60)) for _ in range(40)]
    rows = [(i, t, i + 7, f"s{i}") for i, t in enumerate(clean + [clean[3], clean[3] + " more", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, score string")
    marks = [(i, 1, 0) for i in range(40)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for (_, stage), left in zip(corpus_pipeline.STAGES[:3], (44, 42, 40)):
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() == left
        assert kept.where("n_words != doc_id + 7 or score != concat('s', doc_id)").isEmpty()
        assert stage(spark, docs.limit(0), str(tmp_path)).isEmpty()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(40))
