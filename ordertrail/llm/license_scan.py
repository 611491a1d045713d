"""Licenses in texts, by template markup.

A license template is wording with two kinds of regions: optional ones, which
may be missing, and replaceable ones, where a licensor writes a name of their
own.  Templates compile into one automaton over words.  It accepts a passage
only if all mandatory wording stands there, in order and word for word.  The
automaton starts wherever the first two words of a template stand, so most
texts never enter it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertrail.llm.words import ALPHANUMERIC, byte_slices, window_hashes, word_hashes

_MARKUP = re.compile(r"(\[\[|\]\]|<<[^<>]*>>)")


def _words(text: str) -> np.ndarray:
    return word_hashes(pa.array([text], pa.string()), lower=True, kind=ALPHANUMERIC)[0]


class TemplateAutomaton:
    """All templates as states with word edges; ``None`` is an edge that any word takes.

    A replaceable region takes up to ``reach`` words, none included.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]], reach: int = 12) -> None:
        self.edges: list[list[tuple[int | None, int]]] = []
        self.skips: list[list[int]] = []
        self.labels: dict[int, str] = {}
        starts = [self._compile(label, text, reach) for label, texts in templates.items() for text in texts]
        closed = [self._reached([i]) for i in range(len(self.edges))]
        self.next = [[edge for i in reached for edge in self.edges[i]] for reached in closed]
        self.accepts = [{self.labels[i] for i in reached if i in self.labels} for reached in closed]
        # The states after each pair of first words.
        self.entries: dict[int, list[int]] = {}
        for start in starts:
            for first, middle in self.next[start]:
                for second, state in self.next[middle]:
                    if first is None or second is None:
                        raise ValueError("a template starts with two words of its own")
                    pair = window_hashes(np.array([first, second], np.uint64), 2)[0]
                    self.entries.setdefault(int(pair), []).append(state)
        self.pairs = np.array(sorted(self.entries), np.uint64)

    def _state(self) -> int:
        self.edges.append([])
        self.skips.append([])
        return len(self.edges) - 1

    def _compile(self, label: str, text: str, reach: int) -> int:
        start = here = self._state()
        optional: list[int] = []
        for part in _MARKUP.split(text):
            if part == "[[":
                optional.append(here)
            elif part == "]]":
                self.skips[optional.pop()].append(here)
            elif part.startswith("<<"):
                passed = []
                for _ in range(reach):
                    passed.append(here)
                    here = self._state()
                    self.edges[passed[-1]].append((None, here))
                for state in passed:
                    self.skips[state].append(here)
            else:
                for word in _words(part).tolist():
                    before, here = here, self._state()
                    self.edges[before].append((word, here))
        if optional:
            raise ValueError(f"an optional region of {label} has no end")
        self.labels[here] = label
        return start

    def _reached(self, states: list[int]) -> set[int]:
        found = set(states)
        waiting = list(found)
        while waiting:
            for state in self.skips[waiting.pop()]:
                if state not in found:
                    found.add(state)
                    waiting.append(state)
        return found

    def passages(self, words: np.ndarray, seeds: Sequence[int]) -> list[tuple[str, int, int]]:
        """Label, first word and end of every accepted passage, the longest from each start.

        ``seeds`` are the ascending places of the pairs that start a template.
        Where passages from several starts run into one another, the first stands.
        """
        found: dict[tuple[str, int], int] = {}
        active: dict[int, int] = {}
        pairs = window_hashes(words, 2)
        waiting = list(reversed(seeds))
        at = 0
        while active or waiting:
            if not active:
                at = waiting[-1] + 2
            while waiting and waiting[-1] + 2 == at:
                seed = waiting.pop()
                for state in self.entries[int(pairs[seed])]:
                    active.setdefault(state, seed)
            for state, start in active.items():
                for label in self.accepts[state]:
                    found[label, start] = at
            if at == len(words):
                break
            word, after = int(words[at]), {}
            for state, start in active.items():
                for edge, target in self.next[state]:
                    if edge is None or edge == word:
                        after[target] = min(start, after.get(target, start))
            active = after
            at += 1
        return [(label, start, end) for (label, start), end in found.items()]


def _scanned(texts: pa.Array, phrases: Mapping[str, str], automaton: TemplateAutomaton) -> dict[str, pa.Array]:
    words, first = word_hashes(texts, lower=True, kind=ALPHANUMERIC)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(texts)), counts)
    base: list[set[str]] = [set() for _ in range(len(texts))]
    added: list[set[str]] = [set() for _ in range(len(texts))]
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    starts, depth = [], np.zeros(len(words) + 1, np.int64)
    for phrase, label in phrases.items():
        wanted = _words(phrase)
        found = np.flatnonzero(window_hashes(words, len(wanted)) == window_hashes(wanted, len(wanted)))
        found = found[doc[found] == doc[found + len(wanted) - 1]]
        starts.append(found)
        np.add.at(depth, found, 1)
        np.add.at(depth, found + len(wanted), -1)
        for i in np.unique(doc[found]).tolist():
            base[i].add(label)
    seeds = np.flatnonzero(np.isin(window_hashes(words, 2), automaton.pairs))
    seeds = seeds[doc[seeds] == doc[seeds + 1]]
    cuts = np.searchsorted(seeds, first)
    for i in np.unique(doc[seeds]).tolist():
        own = seeds[cuts[i]:cuts[i + 1]] - first[i]
        for label, start, end in automaton.passages(words[first[i]:first[i + 1]], own.tolist()):
            added[i].add(label)
            spans[i].append({"label": label, "first_word": start, "last_word": end - 1})
            depth[first[i] + start] += 1
            depth[first[i] + end] -= 1
    places = np.sort(np.concatenate(starts)) if starts else np.empty(0, np.int64)
    cuts = np.searchsorted(places, first)
    held = np.diff(cuts)
    padded = np.append(places, 0)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(depth)[:-1] > 0)])
    joined = lambda labels: pa.array([",".join(sorted(x)) for x in labels], pa.string())
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])
    return {
        "n_words": pa.array(counts), "n_base": pa.array(held),
        "first_word": pa.array(padded[cuts[:-1]] - first[:-1], mask=held == 0),
        "last_word": pa.array(padded[cuts[1:] - 1] - first[:-1], mask=held == 0),
        "base_labels": joined(base), "labels": joined(b | a for b, a in zip(base, added, strict=True)),
        "score": pa.array((covered[first[1:]] - covered[first[:-1]]) / np.maximum(counts, 1)),
        "passages": pa.array([sorted(x, key=lambda s: (s["first_word"], s["label"])) for x in spans], pa.list_(span)),
    }


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace ``text`` by what it says about licenses.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z in lower case, counted from 0.  ``phrases`` maps short wordings
    to labels.  ``n_base`` counts the places where one stands,
    ``first_word`` and ``last_word`` are the lowest and highest of them, and
    ``base_labels`` names their labels.  ``passages`` lists what the
    ``templates`` of each label accept, and ``labels`` has the labels of both.
    ``score`` is the share of the words that belong to either: 1 for a text
    that is nothing but a license.

    A NULL or empty text has no words, no labels (an empty string) and the
    score 0.  Rows never move, repeated ones are judged alike, and other
    columns pass through; those named like an added one are replaced.  Words
    are compared by 64-bit hashes.
    """
    added = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
             "labels": "string", "score": "double",
             "passages": "array<struct<label: string, first_word: long, last_word: long>>"}
    others = [f for f in docs.schema.fields if f.name not in ("text", *added)]
    automaton = TemplateAutomaton(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text"):
            found = _scanned(batch.column("text"), phrases, automaton)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *found.values()],
                                             names=[*(f.name for f in others), *found])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"{c} {t}" for c, t in added.items())])
    return docs.select(*(f.name for f in others), "text").mapInArrow(scan, schema)
