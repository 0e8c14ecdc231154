"""Lexical ranking, the filter audit and the token id archive against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from starling.llm import filter_audit, id_archive, lexical_scan, tokens
from starling.session import scratch_path

TEXTS = [None, "", " ", "-", "The THE the", "the-the_the2 the", "é É x", "a\x00b", "word " * 4000,
         "cat dog", "cat dog", "dog cat", "Çat cat cat", "#hash cat"]


def made_up(count: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "cat dog the Éa x9 A".split() for b in ("", "s", "-s", "_1", "ß")]
    return TEXTS + [" ".join(rng.choices(words, k=rng.choice([1, 3, 30, 300]))) for _ in range(count)]


def ranked(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    """The same ranking, computed plainly."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    counts = {i: Counter(terms(t)) for i, t in docs}
    n = sum(1 for c in counts.values() if c)
    total = sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for doc, own in counts.items():
            m = 10 + 90 * sum(own.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in set(terms(text)) if own[t])
            scores.append((-score, doc))
        best = [pair for pair in sorted(scores) if pair[0]][:k]
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block_terms", [4, 1000])
def test_ranking_equals_brute_force(spark, monkeypatch, block_terms):
    docs = list(enumerate(made_up(300, 1)))
    items = {1: "The cat!", 2: "dogs-s É", 3: None, 4: "absent", 5: "x9_1 the the cat A", 6: "é ß"}
    monkeypatch.setattr(lexical_scan.item_blocks, "__defaults__", (block_terms,))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs] + [(None, "cat cat", "x")],
                                  "doc_id long, text string, score string")
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = lexical_scan.rank_documents(frame, asked, 7)
    assert {tuple(r) for r in found.collect()} == ranked(docs, items, 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical_scan.rank_documents(frame.limit(0), asked).count() == 0
    assert lexical_scan.rank_documents(frame, asked.limit(0)).count() == 0


def test_filter_audit_equals_removing_step_by_step(spark):
    rng = random.Random(4)
    texts = made_up(40, 2) + ["w " * 250, " ".join(map(str, range(250))), "LOUD " * 220]
    docs = [(i, rng.choice(texts), rng.choice([None, "", "en"])) for i in range(150)]
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)]
    failed, seen = {}, set()
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        failed[i] = {name for name, bad in tests.items() if bad}
        seen.add(text)
    good, toxic = ({r[0] for r in marks if r[at] == 1} for at in (1, 2))
    expected, shares = {}, Counter()
    for part in ("", "en"):
        own = {i for i, _, lang in docs if (lang or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, name in enumerate(order, 1):
                out = {i for i in left if name in failed[i]}
                gone = {i for i in own - left if name in failed[i]}
                left -= out
                shares[part, name] += len(out)
                expected[part, order, step] = (
                    len(left), len(out), len(gone), sum(failed[i] == {name} for i in own),
                    len(out & good), len(out & toxic))
    frame = spark.createDataFrame([(*d, "x") for d in docs],
                                  "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(frame, labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in rows} == expected and len(rows) == 1200
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in rows)
    assert filter_audit.audit_filters(frame.limit(0), labels).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(0).integers(-1 << 62, 1 << 62, 50_000)
    found = id_archive.PerfectHash.of(keys)
    assert sorted(found.slots(keys)) == list(range(len(keys)))
    assert len(found.bits) < 5 * len(keys)
    assert id_archive.PerfectHash.of(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]


def test_archive_gives_back_all_ids(spark):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    encode = tokens.load_tokenizer(path).encode
    texts = dict(zip(random.Random(5).sample(range(-500, 10**12), 314), made_up(300, 3)))
    rows = [(i, t, None) for i, t in texts.items()] + [(None, "no key", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = scratch_path(spark, "archive-test")
    id_archive.write_archive(docs, folder, path)
    reader, expected, at = id_archive.ArchiveReader(spark, folder), [], 0
    for doc_id in sorted(texts):
        ids = encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        assert reader.get(doc_id).tolist() == ids
        at += len(ids)
    assert reader.get(77) is None or 77 in texts
    assert sorted(map(tuple, id_archive.id_checksums(spark, folder, docs).collect())) == expected


def test_archive_of_repeated_keys_and_of_nothing(spark):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "a b"), (1, "c"), (2, "d"), (1, "a b")], "doc_id long, text string")
    for rows, count in ((docs, 4), (docs.limit(0), 0)):
        folder = scratch_path(spark, "archive-test")
        id_archive.write_archive(rows, folder, path)
        assert id_archive.id_checksums(spark, folder, docs).count() == count
