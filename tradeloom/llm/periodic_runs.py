"""Stretches of text that repeat themselves at once, such as a phrase said again and again.

A run is a stretch of consecutive words in which words ``period`` places apart
are the same. All runs with at least four periods and six words are found, and
in the cleaned text each keeps only its first period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.arrow_text import distinct_words, gathered, text_bytes, text_slices, words_of
from tradeloom.llm.shingles import IN_WORD, mixed

LEAST_PERIODS = 4
LEAST_WORDS = 6
# Any run shows this many words a second time.
GRAM = LEAST_WORDS - 1


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and greatest length of each state (the root is 1), and the state of each prefix."""
    link, length, following, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        new = len(link)
        link.append(1)
        length.append(length[last] + 1)
        following.append({})
        p = last
        while p and word not in following[p]:
            following[p][word] = new
            p = link[p]
        if p:
            q = following[p][word]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(link)
                link.append(link[q])
                length.append(length[p] + 1)
                following.append(following[q].copy())
                link[q] = link[new] = clone
                while p and following[p].get(word) == q:
                    following[p][word] = clone
                    p = link[p]
        prefixes.append(new)
        last = new
    return link, length, prefixes


class LastOccurrences:
    """The suffix links of an automaton as a link-cut tree, coloured by where each state's words last ended.

    States between the root and the last visited one form paths of one colour.
    A path is a splay tree, whose root holds the colour.
    """

    def __init__(self, link: list[int], length: list[int]):
        self.parent, self.length = link[:], length
        self.left, self.right, self.colour = ([0] * len(link) for _ in range(3))

    def _to_root(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        while True:
            p = parent[x]
            if left[p] != x and right[p] != x or not p:
                return
            g = parent[p]
            top = not g or left[g] != p and right[g] != p
            if not top:
                # Two steps at once; first the upper edge when both go the same way.
                self._rotate(p if (left[g] == p) == (left[p] == x) else x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        p = parent[x]
        g = parent[p]
        if g and left[g] == p:
            left[g] = x
        elif g and right[g] == p:
            right[g] = x
        else:
            self.colour[x] = self.colour[p]
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved:
            parent[moved] = p
        parent[p], parent[x] = x, g

    def visit(self, state: int, end: int) -> list[tuple[int, int]]:
        """Recolour the path from the root to ``state`` with ``end``.

        Returns (length, end) for each stretch of it that had a colour: the
        longest words of the stretch, which ended there before.
        """
        before, below, x = [], 0, state
        while x:
            self._to_root(x)
            if self.right[x]:
                self.colour[self.right[x]] = self.colour[x]
            if self.colour[x]:
                before.append((self.length[x], self.colour[x]))
            self.right[x] = below
            below, x = x, self.parent[x]
        self.colour[below] = end
        self._to_root(state)
        return before


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays are equal."""
    at, step, most = 0, 64, min(len(a), len(b))
    while at < most:
        different = np.flatnonzero(a[at : min(at + step, most)] != b[at : min(at + step, most)])
        if len(different):
            return at + int(different[0])
        at, step = at + step, 2 * step
    return most


def runs_of(words: np.ndarray, low: int, high: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of a text that show in its words from ``low`` to ``high``.

    When a word is appended, each stretch of the automaton's path tells where
    the latest words ended before. If that is near enough for them to overlap,
    both places together are a repetition, which is then extended both ways.
    """
    link, length, prefixes = suffix_automaton(words[low:high].tolist())
    paths, found, known_to = LastOccurrences(link, length), set(), {}
    for k, state in enumerate(prefixes, 1):
        for same, end in paths.visit(state, k):
            period = k - end
            if same < (LEAST_PERIODS - 1) * period or known_to.get(period, 0) >= low + k:
                continue
            at = low + k
            stop = at + _matching(words[at:], words[at - period :])
            start = at - period - _matching(words[:at][::-1], words[: at - period][::-1])
            known_to[period] = stop
            if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.add((start, stop - start, period))
    return found


def repetitive_parts(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Parts (text, from, to) of texts that together hold every run; few texts have any.

    In a run all words after its first period begin a group of ``GRAM`` words
    that came before, at most a third of their number earlier. Parts without
    such groups need no closer look.
    """
    starts = len(words) - GRAM + 1
    if starts <= 0:
        return
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    code = text[:starts].astype(np.uint64)
    for k in range(GRAM):
        code = mixed(code * np.uint64(0x9E3779B97F4A7C15) + words[k : starts + k].astype(np.uint64))
    whole = np.flatnonzero(text[:starts] == text[GRAM - 1 :])
    order = whole[np.argsort(code[whole], kind="stable")]
    again = code[order[1:]] == code[order[:-1]]
    back = np.zeros(starts + 1, np.int64)
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], back > 0)))).reshape(-1, 2)
    if not len(edges):
        return
    nearest = np.minimum.reduceat(np.where(back > 0, back, len(words)), edges.ravel())[::2]
    span = edges[:, 1] - edges[:, 0] + GRAM - 1
    for a, n in zip(edges[:, 0][3 * nearest <= span], span[3 * nearest <= span], strict=True):
        yield int(text[a]), max(int(ends[text[a]]), int(a - n // 3)), int(a + n)


def text_runs(text: Column) -> Column:
    """Struct of a text's ``n_words``, its ``runs`` by start and period, and the ``collapsed`` text.

    A run has a start (words from 0), a length and a period, all in words. The
    collapsed text has one space between words and lacks every word that some
    run holds after its first period. A null text counts as empty.
    """

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_described(*part) for part in _cut(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], RESULT)

    return found(text)


RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
RESULT = pa.struct({"n_words": pa.int64(), "runs": pa.list_(RUN), "collapsed": pa.string()})


def _cut(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for at, to in text_slices(offsets):
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]


def _described(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    first, last, ends = words_of(data, offsets, IN_WORD)
    kept, runs = np.ones(len(first), bool), [set() for _ in ends[1:]]
    if len(first):
        words, _ = distinct_words(data, first, last)
        for text, low, high in repetitive_parts(words, ends):
            at, to = int(ends[text]), int(ends[text + 1])
            runs[text] |= runs_of(words[at:to], low - at, high - at)
        for text in (k for k, r in enumerate(runs) if r):
            for start, length, period in runs[text]:
                kept[ends[text] + start + period : ends[text] + start + length] = False
    left = np.concatenate(([0], np.cumsum(kept)))[ends]
    begin, size = first[kept], (last - first)[kept] + 1
    # Each word takes the byte after it along, which becomes a space; the last word of a text does not.
    size[left[1:][np.diff(left) > 0] - 1] -= 1
    body = gathered(np.append(data, np.uint8(32)), begin, size)
    stops = np.concatenate(([0], np.cumsum(size)))
    between = np.ones(len(size), bool)
    between[left[1:][np.diff(left) > 0] - 1] = False
    body[stops[1:][between] - 1] = 32
    collapsed = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(stops[left].astype(np.int64)), pa.py_buffer(body)])
    listed = pa.array([[{"start": s, "length": n, "period": p} for s, n, p in sorted(r, key=lambda r: (r[0], r[2]))] for r in runs], RESULT.field("runs").type)
    return pa.StructArray.from_arrays([pa.array(np.diff(ends)), listed, collapsed.cast(pa.string())], fields=list(RESULT))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed text of every document.

    ``docs`` has doc_id and text; other columns play no part. Repeated rows
    give repeated results. Memory grows with the longest repetitive part of a
    single text, not with the number of texts.
    """
    return docs.select("doc_id", text_runs(F.col("text")).alias("r")).select("doc_id", "r.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start counts, then the one
    with the smallest period. ``exponent_milli`` is its length in thousandths
    of a period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
