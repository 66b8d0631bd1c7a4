"""Licence scans with a generalised suffix automaton of licence words.

Streaming a text's words through the automaton gives, at every word, the
longest run of words ending there that stands in some licence text.  Long
matches that keep a template's order are chained into the span of it that the
text covers, and where several templates claim the same words, the one that
covers most has them; short licence names are found by the same pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.llm.arrays import chunks, split_words, text_bytes
from sparktab.llm.license_texts import NAMES, NOTICES

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


class SuffixAutomaton:
    """All runs of words of several texts; ``ends`` has where each state's runs end, as (text, last word)."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for number, words in enumerate(texts):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, at))
        for state in sorted(range(1, len(self.length)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following), self.length.append(length), self.link.append(link), self.ends.append(set())
        return len(self.length) - 1

    def _split(self, before: int, word: int) -> int:
        """The state that holds exactly the runs of ``before`` continued by ``word``."""
        to = self.next[before][word]
        if self.length[to] == self.length[before] + 1:
            return to
        own = self._state(self.length[before] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = own
        while before >= 0 and self.next[before].get(word) == to:
            self.next[before][word] = own
            before = self.link[before]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        own = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = own
            last = self.link[last]
        if last >= 0:
            self.link[own] = self._split(last, word)
        return own

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """At each word: the length of the longest run ending there that some text holds, and its state."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length, state


class Scanner:
    """Finds names and notices in texts; built once a task."""

    def __init__(self, names: list[tuple[str, str]], notices: list[tuple[str, str]], least_words: int, least_share: float, most_gap: int) -> None:
        self.texts, self.names = [*names, *notices], len(names)
        split = [WORD.findall(t.encode().lower()) for _, t in self.texts]
        self.codes = {w: i for i, w in enumerate(sorted({w for ws in split for w in ws}))}
        self.lengths = [len(ws) for ws in split]
        self.required = [self._in_braces(t) for _, t in self.texts]
        self.automaton = SuffixAutomaton([[self.codes[w] for w in ws] for ws in split])
        self.least_words, self.least_share, self.most_gap = least_words, least_share, most_gap
        self.shortest = min([*self.lengths[:self.names], least_words])
        padded = [np.frombuffer(w[:8].ljust(8, b"\0"), "<u8")[0] for w in self.codes]
        self.keys = np.unique(self._key(np.array(padded, np.uint64), np.array([len(w) for w in self.codes], np.uint64)))

    @staticmethod
    def _in_braces(text: str) -> set[int]:
        """Places of the words in braces, which a span of the text must hold."""
        counts = [len(WORD.findall(part.lower().encode())) for part in re.split("[{}]", text)]
        return {sum(counts[:i]) + k for i in range(1, len(counts), 2) for k in range(counts[i])}

    @staticmethod
    def _key(first_bytes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return first_bytes * np.uint64(0x9E3779B97F4A7C15) + lengths

    def scan_rows(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, list, list]]:
        """Words, names (label, first word) and spans (label, first word, last word, share) of each row."""
        split = split_words(data, starts)
        text, firsts, lengths, own = split.text, split.firsts, split.lengths, split.rows
        keys = self._key(split.eight_bytes(firsts), lengths.astype(np.uint64))
        place = np.searchsorted(self.keys, keys)
        known = self.keys[np.minimum(place, len(self.keys) - 1)] == keys
        # Runs of licence words; only those long enough to hold a match are streamed.
        begins = np.flatnonzero(known & ~np.concatenate(([False], known[:-1])))
        stops = np.flatnonzero(known & ~np.concatenate((known[1:], [False]))) + 1
        long = stops - begins >= self.shortest
        runs: dict[int, list[tuple[int, int]]] = {}
        for a, b in zip(begins[long].tolist(), stops[long].tolist()):
            row = int(np.searchsorted(own, a, "right")) - 1
            while a < b:  # a run may go on into the next rows
                end = min(b, int(own[row + 1]))
                if end - a >= self.shortest:
                    runs.setdefault(row, []).append((a, end))
                a, row = max(a, end), row + 1
        for row in range(len(starts) - 1):
            names, matches = [], []
            for a, b in runs.get(row, ()):
                words = [text[firsts[i]:firsts[i] + lengths[i]].tobytes() for i in range(a, b)]
                self._run([self.codes.get(w, -1) for w in words], int(a - own[row]), names, matches)
            yield int(own[row + 1] - own[row]), names, self._spans(matches)

    def _run(self, words: list[int], first: int, names: list, matches: list) -> None:
        found = list(self.automaton.statistics(words))
        for i, (length, state) in enumerate(found):
            for number, end in self.automaton.ends[state]:
                if number < self.names:
                    if end == self.lengths[number] - 1 and length >= self.lengths[number]:
                        names.append((self.texts[number][0], first + i - end))
                elif length >= self.least_words and (i + 1 == len(found) or found[i + 1][0] != length + 1):
                    matches.append((number, first + i - length + 1, end - length + 1, length))
            if length < self.automaton.length[state] or self.automaton.link[state] > 0:
                names += self._shorter_names(state, length, first + i)

    def _shorter_names(self, state: int, length: int, at: int) -> list[tuple[str, int]]:
        """Names that end here but stand apart from the longest match's own places."""
        listed = {n for n, _ in self.automaton.ends[state]}
        found = []
        while (state := self.automaton.link[state]) > 0:
            for number, end in self.automaton.ends[state]:
                if number < self.names and number not in listed and end == self.lengths[number] - 1 and self.automaton.length[state] >= self.lengths[number]:
                    listed.add(number)
                    found.append((self.texts[number][0], at - end))
        return found

    def _spans(self, matches: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains of matches in a template's order, each no more than ``most_gap`` words after the one before.

        A word of the text counts for one chain only, the longest or else the one that covers most of its template.
        """
        found = []
        for number in sorted({m[0] for m in matches}):
            chain: list[tuple[int, int, int]] = []
            for _, at, place, length in [*sorted(m for m in matches if m[0] == number), (number, float("inf"), 0, 0)]:
                if chain:
                    last_at, last_place, last_length = chain[-1]
                    if at < last_at + last_length + self.most_gap and place >= last_place + last_length and at >= last_at + last_length:
                        chain.append((at, place, length))
                        continue
                    share = sum(c[2] for c in chain) / self.lengths[number]
                    if share >= self.least_share and self.required[number] <= {p + k for _, p, n in chain for k in range(n)}:
                        found.append((share, number, {a + k for a, _, n in chain for k in range(n)}))
                    if at < last_at + last_length and length <= last_length:
                        continue  # an overlapping place of the same words
                chain = [(at, place, length)]
        spans, taken = [], set()
        for share, number, words in sorted(found, key=lambda f: (-len(f[2]), -f[0], f[1])):
            if len(words - taken) >= self.least_share * self.lengths[number]:
                taken |= words
                spans.append((self.texts[number][0], min(words), max(words), min(1.0, share)))
        return sorted(spans, key=lambda s: s[1:3])


def scan(docs: DataFrame, text_col: str = "text", names: list[tuple[str, str]] = NAMES, notices: list[tuple[str, str]] = NOTICES,
         least_words: int = 4, least_share: float = 0.6, most_gap: int = 12) -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``names`` and ``spans`` (columns of these names are replaced).

    ``names`` lists every place (label, first_word) where a licence name's
    words stand together; ``spans`` lists covered parts of notices (label,
    first_word, last_word, share of the notice).  Words are runs of ASCII
    letters, digits and characters beyond ASCII, A-Z lower-cased; a null text
    has none.  Matches of ``least_words`` words or more are chained.  A notice
    is found only with those of its words that stand in braces.
    """
    made = ("n_words", "names", "spans")
    kept = [c for c in docs.columns if c not in (*made, text_col)]
    found = T.StructType.fromDDL("n_words long, names array<struct<label:string,first_word:long>>, "
                                     "spans array<struct<label:string,first_word:long,last_word:long,share:double>>")
    name_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))
    span_type = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(names, notices, least_words, least_share, most_gap)
        for batch in batches:
            data, starts = text_bytes(batch.column(len(kept)))
            for first, end in chunks(starts):
                words, places, spans = zip(*scanner.scan_rows(data[starts[first]:starts[end]], starts[first:end + 1] - starts[first]))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, end - first) for c in batch.columns[:-1]), pa.array(words, pa.int64()),
                     pa.array([[{"label": a, "first_word": b} for a, b in p] for p in places], name_type),
                     pa.array([[dict(zip(("label", "first_word", "last_word", "share"), x)) for x in p] for p in spans], span_type)],
                    names=[*kept, *made])

    return docs.select(*[F.col(c) for c in kept], F.col(text_col).cast("binary").alias("_scanned")).mapInArrow(
        rows, T.StructType([*[docs.schema[c] for c in kept], *found.fields]))
