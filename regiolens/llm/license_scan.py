"""Licence detection with a generalised suffix automaton.

One automaton holds the words of all licence templates and phrases.  Streaming a
text through it gives, at every word, the longest run ending there that occurs
in some template.  Long runs that follow each other in text and template are
chained into one covered span, so a template is found despite small edits, names
and years; a phrase must be found whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.llm.text_arrays import LOWER, WORD, pieces, run_hashes, runs

#: Phrases that name a licence, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Characteristic passages of well-known licences, and their labels.
TEMPLATES = {
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by": "licensed under a creative commons attribution 4 0 international license",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction including without limitation "
           "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "apache": "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
              "with the license you may obtain a copy of the license at",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation either version 3 of the license or at your "
           "option any later version",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
}


@dataclass
class _State:
    longest: int
    link: int
    follow: dict[int, int]
    ends: dict[int, int]  # template -> where its first occurrence of this state's runs ends


class SuffixAutomaton:
    """All word runs of several token sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [_State(0, -1, {}, {})]
        for number, sequence in enumerate(sequences):
            last = 0
            for end, token in enumerate(sequence, 1):
                last = self._extend(last, token)
                self.states[last].ends.setdefault(number, end)
        for state in sorted(range(1, len(self.states)), key=lambda i: -self.states[i].longest):
            parent = self.states[self.states[state].link]
            for number, end in self.states[state].ends.items():
                parent.ends[number] = min(end, parent.ends.get(number, end))

    def _extend(self, last: int, token: int) -> int:
        known = self.states[last].follow.get(token)
        if known is not None and self.states[known].longest == self.states[last].longest + 1:
            return known
        if known is None:
            self.states.append(_State(self.states[last].longest + 1, 0, {}, {}))
            new, at = len(self.states) - 1, last
            while at >= 0 and token not in self.states[at].follow:
                self.states[at].follow[token] = new
                at = self.states[at].link
            if at >= 0:
                self.states[new].link = self._split(at, token)
            return new
        return self._split(last, token)

    def _split(self, at: int, token: int) -> int:
        """The state for the longest run of ``at`` followed by ``token``, parted from longer ones."""
        old = self.states[at].follow[token]
        if self.states[old].longest == self.states[at].longest + 1:
            return old
        self.states.append(_State(self.states[at].longest + 1, self.states[old].link, dict(self.states[old].follow), {}))
        new = len(self.states) - 1
        self.states[old].link = new
        while at >= 0 and self.states[at].follow.get(token) == old:
            self.states[at].follow[token] = new
            at = self.states[at].link
        return new

    def matches(self, tokens: list[int]):
        """Yield for each token the state and length of the longest known run that ends there."""
        state = length = 0
        for token in tokens:
            while state and token not in self.states[state].follow:
                state = self.states[state].link
                length = self.states[state].longest
            if token in self.states[state].follow:
                state = self.states[state].follow[token]
                length += 1
            yield state, length


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = runs(WORD[data], np.array([0, len(data)]))
    return run_hashes(data, starts, ends)


class Scanner:
    """Finds phrases and templates in streams of words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str], least_run: int, most_gap: int, coverage: float):
        texts = [_hashes(x.lower()) for x in [*phrases, *templates.values()]]
        self.words = np.unique(np.concatenate(texts))
        self.labels, self.phrases = [*phrases.values(), *templates], len(phrases)
        self.sizes = [len(x) for x in texts]
        self.automaton = SuffixAutomaton([np.searchsorted(self.words, x).tolist() for x in texts])
        self.least_run, self.most_gap, self.coverage = least_run, most_gap, coverage
        self.whole = [self._whole(i) for i in range(len(self.automaton.states))]

    def _whole(self, state: int) -> list[int]:
        """The phrases that are a suffix of the state's runs."""
        found = []
        while state > 0:
            own = self.automaton.states[state]
            found += [i for i in range(self.phrases) if own.longest == self.sizes[i] == own.ends.get(i)]
            state = own.link
        return found

    def scan(self, tokens: list[int], start: int, places: list, chains: dict[int, list]) -> None:
        """Add what the words from ``start`` on hold: (phrase, first word), and chains by template.

        A chain is [first word, end, end in the template, words covered].
        """
        states, before = self.automaton.states, []
        for i, (state, length) in enumerate(self.automaton.matches(tokens)):
            places += [(p, start + i + 1 - self.sizes[p]) for p in self.whole[state] if self.sizes[p] <= length]
            before.append((state, length))
        for i, (state, length) in enumerate(before):
            if length < self.least_run or i + 1 < len(before) and before[i + 1][1] == length + 1:
                continue
            end = start + i + 1
            for template, position in states[state].ends.items():
                if template < self.phrases:
                    continue
                own = chains.setdefault(template, [])
                if own and end - length - own[-1][1] <= self.most_gap and position > own[-1][2]:
                    new = min(length, end - own[-1][1], position - own[-1][2])
                    own[-1][1:] = [end, position, own[-1][3] + new]
                else:
                    own.append([end - length, end, position, length])

    def result(self, places: list, chains: dict[int, list]) -> dict:
        """Labels, covered spans and score of one text."""
        spans = [{"label": self.labels[t], "first_word": c[0], "n_words": c[1] - c[0], "coverage": c[3] / self.sizes[t]}
                 for t, own in chains.items() for c in own if c[3] >= self.coverage * self.sizes[t]]
        starts = [s for _, s in places]
        base = {self.labels[p] for p, _ in places}
        best = max((c[3] / self.sizes[t] for t, own in chains.items() for c in own), default=0.0)
        return {"n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {s["label"] for s in spans})),
                "score": 1.0 if base else min(best, 1.0), "spans": sorted(spans, key=lambda s: (s["first_word"], s["label"]))}


SPANS = "array<struct<label: string, first_word: long, n_words: long, coverage: double>>"


def scan_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES, least_run: int = 4, most_gap: int = 12,
                  coverage: float = 0.7) -> DataFrame:
    """Scan every whole text; words are runs of letters and digits, A-Z as a-z.

    Per document: ``n_words``; the number of phrase occurrences ``n_base`` with the
    smallest and largest word they start at; ``base_labels`` from phrases and
    ``labels`` from phrases and templates (sorted, comma-joined); ``score``, 1 if
    there is a phrase, else the best covered share of a template; ``spans`` of
    templates covered by at least ``coverage``, from chains of runs of ``least_run``
    words or more that lie at most ``most_gap`` words apart.  Null texts are empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast((phrases, templates, least_run, most_gap, coverage))

    def scan(batches):
        scanner = Scanner(*shared.value)
        shortest = min([scanner.least_run, *scanner.sizes])
        empty = scanner.result([], {})
        for batch in batches:
            counts, found = [], []
            for _, data, offsets in pieces(batch.column(1)):
                data = LOWER[data]
                starts, ends, at = runs(WORD[data], offsets)
                counts.append(np.diff(at))
                hashes = run_hashes(data, starts, ends)
                token = np.minimum(np.searchsorted(scanner.words, hashes), len(scanner.words) - 1)
                first, last, _ = runs(scanner.words[token] == hashes, at)
                long = last - first >= shortest
                first, last = first[long], last[long]
                owner = np.searchsorted(at, first, "right") - 1
                rows: dict[int, tuple[list, dict]] = {}
                for row, i, j in zip(owner.tolist(), first.tolist(), last.tolist()):
                    places, chains = rows.setdefault(row, ([], {}))
                    scanner.scan(token[i:j].tolist(), i - int(at[row]), places, chains)
                found += [scanner.result(*rows[i]) if i in rows else empty for i in range(len(offsets) - 1)]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                                   *(pa.array([x[c] for x in found], kind) for c, kind in kinds.items())],
                                  [key, "n_words", *kinds])

    kinds = {"n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(),
             "labels": pa.string(), "score": pa.float64(),
             "spans": pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                                          ("coverage", pa.float64())]))}
    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.col(text).cast("string")).mapInArrow(
        scan, f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              f"labels string, score double, spans {SPANS}")
