"""Finding licence notices in texts with a suffix automaton of the licences' words.

The automaton holds every run of words that occurs in any template. Streaming a text through it
gives, at each word, the longest run ending there that some template contains (the matching
statistics). Long runs that follow each other in a template's order are chained; the share of the
template that a chain covers is its score. A chain may skip some words, but none that tells licences
apart: "Attribution-ShareAlike" is not "Attribution" with a word in between.

Only words of the templates can continue a run. They are found for a whole batch of texts at once
by hash, and only stretches in which every pair of neighbours occurs in a template are streamed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from starling.llm.batches import with_text_columns
from starling.llm.words import ALPHANUMERIC, FOLD, Words, find_words, text_bytes

# Phrases whose every occurrence is counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

CREATIVE_COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}

# The wording of common licence notices.
TEMPLATES = [
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a "
               "copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free "
             "Software Foundation"),
    ("lgpl", "licensed under the GNU Lesser General Public License, version 3"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free "
             "Software Foundation"),
    ("agpl", "licensed under the GNU Affero General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software without "
                     "specific prior written permission"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl", "made available under the terms of the Eclipse Public License v. 2.0"),
    *((f"cc-{code}", f"licensed under CC {code.upper()} 4.0") for code in CREATIVE_COMMONS),
    *((f"cc-{code}", f"licensed under a Creative Commons {name} 4.0 International License")
      for code, name in CREATIVE_COMMONS.items()),
]
# Words that tell one licence from another.
TELLING = ("mit apache gnu lesser library affero bsd isc mozilla eclipse attribution sharealike noncommercial "
           "noderivatives noderivs share alike commercial derivatives by sa nc nd")
LEAST_RUN = 3
LONGEST_GAP = 8
LEAST_COVER = 0.75

FIELDS = [StructField(name, LongType()) for name in
          ("n_words", "n_base", "first_word", "last_word")] + [
    StructField("base_labels", StringType()), StructField("labels", StringType()),
    StructField("score", DoubleType())]


class SuffixAutomaton:
    """All runs of tokens of several sequences. ends[state] gives, for each sequence that holds
    the state's runs, the position after their first occurrence there."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.ends = [-1], [0], [{}]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, token in enumerate(sequence, 1):
                last = self._extend(last, token)
                self.ends[last].setdefault(number, position)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for number, position in self.ends[state].items():
                above[number] = min(position, above.get(number, position))

    def _new(self, size: int, next_: dict[int, int], link: int) -> int:
        self.size.append(size)
        self.next.append(next_)
        self.link.append(link)
        self.ends.append({})
        return len(self.size) - 1

    def _split(self, state: int, token: int) -> int:
        """The state of exactly the runs of `state` followed by `token`."""
        target = self.next[state][token]
        if self.size[target] == self.size[state] + 1:
            return target
        copy = self._new(self.size[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new, state = self._new(self.size[last] + 1, {}, 0), last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, token)
        return new

    def stream(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """For each token, the state and length of the longest known run that ends there."""
        state = length = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if token in self.next[state]:
                state = self.next[state][token]
                length += 1
            yield state, length


class LicenseScanner:
    """The templates' automaton and vocabulary, and the scan of a batch of texts."""

    def __init__(self, phrases: dict[str, str] = PHRASES,
                 templates: list[tuple[str, str]] = TEMPLATES):
        texts = [*phrases, *(text for _, text in templates)]
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        words = self._words(pa.array(texts, pa.large_string()))
        self.known = np.unique(words.hashes)
        ids = np.searchsorted(self.known, words.hashes)
        parts = [part.tolist() for part in np.split(ids, words.first[1:-1])]
        self.lengths = [len(part) for part in parts]
        self.automaton = SuffixAutomaton(parts)
        # By word hash, as a telling word may be in no template.
        self.telling = np.unique(self._words(pa.array([TELLING], pa.large_string())).hashes)
        # How many telling words come before each position of each template.
        self.told = [self._told(self.known[part]).tolist() for part in parts]
        self.pairs = np.zeros((len(self.known) + 1,) * 2, bool)
        for part in parts:
            self.pairs[part[:-1], part[1:]] = True
        # The phrases that end wherever a run of the state ends, if the run is long enough.
        self.phrases: list[list[int]] = [[] for _ in self.automaton.size]
        size, link, ends = self.automaton.size, self.automaton.link, self.automaton.ends
        for state in sorted(range(1, len(size)), key=size.__getitem__):
            self.phrases[state] = self.phrases[link[state]] + [
                phrase for phrase in range(len(phrases))
                if ends[state].get(phrase) == self.lengths[phrase]
                and size[link[state]] < self.lengths[phrase] <= size[state]]

    @staticmethod
    def _words(texts: pa.Array) -> Words:
        data, bounds = text_bytes(texts)
        return find_words(FOLD[data], bounds, ALPHANUMERIC)

    def _told(self, hashes: np.ndarray) -> np.ndarray:
        """How many telling words come before each word, and in the end the number of all."""
        at = np.minimum(np.searchsorted(self.telling, hashes), len(self.telling) - 1)
        return np.append(0, np.cumsum(self.telling[at] == hashes))

    def __call__(self, texts: pa.Array) -> list:
        words = self._words(texts)
        ids = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        ids[self.known[ids] != words.hashes] = len(self.known)
        linked = self.pairs[ids[:-1], ids[1:]] & (words.text[:-1] == words.text[1:])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], linked, [0]]).astype(np.int8)))
        places: dict[int, list[tuple[int, int]]] = {}
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for begin, end in edges.reshape(-1, 2).tolist():
            text = int(words.text[begin])
            self._scan(ids[begin:end + 1].tolist(), begin - int(words.first[text]),
                       places.setdefault(text, []), runs.setdefault(text, []))
        return self._columns(words.first, places, runs, self._told(words.hashes))

    def _scan(self, tokens: list[int], offset: int, places: list, runs: list) -> None:
        """Note the phrases in a stretch as (start, phrase), and its longest runs as (start,
        length, state)."""
        seen = [*self.automaton.stream(tokens), (0, 0)]
        for at in range(len(tokens)):
            state, length = seen[at]
            for phrase in self.phrases[state]:
                if length >= self.lengths[phrase]:
                    places.append((offset + at + 1 - self.lengths[phrase], phrase))
            if length >= LEAST_RUN and seen[at + 1][1] <= length:
                runs.append((offset + at + 1 - length, length, state))

    def _cover(self, runs: list[tuple[int, int, int]], told: np.ndarray) -> tuple[set[str], float]:
        """Labels of the templates that a chain of runs covers in their order, and the largest share
        of a template covered. `told` counts the text's telling words before each of its words."""
        labels, most = set(), 0.0
        chains: dict[int, tuple[int, int, int]] = {}
        for start, length, state in runs:
            for template, end in self.automaton.ends[state].items():
                text_end, template_end, covered = chains.get(template, (start, 0, 0))
                own = self.told[template]
                if (start - text_end > LONGEST_GAP or end - length < template_end
                        or told[start] > told[text_end] or own[end - length] > own[template_end]):
                    covered = 0
                # Before its first run a chain may have skipped telling words; then it stays unnamed.
                named = covered > 0 or own[end - length] == 0
                if not named:
                    chains.pop(template, None)
                    most = max(most, length / self.lengths[template])
                    continue
                chains[template] = (start + length, end, covered + length)
                share = min(1.0, (covered + length) / self.lengths[template])
                most = max(most, share)
                if share >= LEAST_COVER and own[end] == own[-1]:
                    labels.add(self.labels[template])
        return labels, most

    def _columns(self, first: np.ndarray, places: dict, runs: dict, told: np.ndarray) -> list:
        rows = []
        for text in range(len(first) - 1):
            found = places.get(text, [])
            starts = [start for start, _ in found]
            base = {self.labels[phrase] for _, phrase in found}
            more, share = self._cover(runs.get(text, []), told[first[text]:])
            rows.append((len(starts), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | more)), 1.0 if base else share))
        kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
        columns = zip(*rows) if rows else [()] * 6
        return [np.diff(first), *(pa.array(list(c), kind) for c, kind in zip(columns, kinds))]


def with_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append what licence notices each text holds.

    n_words; n_base, first_word and last_word: how often the phrases occur, and the first and last
    word at which one starts (null without any); base_labels and labels: the labels of the
    phrases, and those with the labels of covered templates; score: the share covered of the best
    template, 1 where a phrase occurs. Null and empty texts have no words and no labels. All rows and other
    columns stay, repeated rows included; a column named like a new one is replaced. An empty table
    gives no rows.
    """
    return with_text_columns(docs, LicenseScanner, FIELDS, text)
