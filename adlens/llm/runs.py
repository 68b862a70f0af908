"""Finds stretches of words that repeat themselves back to back, in whole texts.

A run is a stretch of consecutive words with smallest period q that no
neighbouring word extends. Words are appended one by one to a suffix automaton
whose suffix links form a link-cut tree. Each node's segment knows where its
strings last ended. Appending a word recolours the path from the new state to
the root; for each segment on the way, the distance d between the previous and
the new end and the segment's length n say how the text repeats: with d <= n,
the last n + d words have period d. Such a square grows with each word until
its run ends.

Every word of a run lies in a 6-gram that occurs twice in the run. Only
stretches covered by such 6-grams enter the automaton, which leaves out most
of an ordinary text and no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import mixed, slices, utf8, word_hashes

#: Fewest words of a run. Half of it is the length of the n-grams that must repeat.
LEAST = 12
#: Times that stretches are cut down to n-grams that repeat within them.
ROUNDS = 3

_ODD = np.random.default_rng(5).integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def periodic_runs(words: list[int], least: int = LEAST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` words and two periods, in order."""
    # The automaton: state 1 is the empty string, 0 none.
    size = 2 * len(words) + 2
    longest, link, steps = [0] * size, [0] * size, [None, {}] + [None] * (size - 2)
    # The link-cut tree: splay trees of path segments, shallow nodes to the left.
    # ``up`` leads from a segment's root to the node above the segment. A root's
    # ``ended`` holds for its whole segment.
    left, right, up, ended = [0] * size, [0] * size, [0] * size, [-1] * size

    def splay(x: int) -> None:
        """Make ``x`` the root of its segment."""
        p = up[x]
        while p and (left[p] == x or right[p] == x):
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner:
                # Turn the parent first where both steps lead the same way, else x twice.
                turns = ((p, g), (x, p)) if (left[g] == p) == (left[p] == x) else ((x, p), (x, g))
            else:
                turns = ((x, p),)
                ended[x] = ended[p]
            for a, b in turns:
                above = up[b]
                if left[b] == a:
                    moved = left[b] = right[a]
                    right[a] = b
                else:
                    moved = right[b] = left[a]
                    left[a] = b
                if moved:
                    up[moved] = b
                up[b], up[a] = a, above
                if left[above] == b:
                    left[above] = a
                elif right[above] == b:
                    right[above] = a
            if inner and not (up[x] and (left[up[x]] == x or right[up[x]] == x)):
                ended[x] = ended[g]
            p = up[x]

    states, last, ends = 2, 1, {}
    for i, word in enumerate(words):
        new = states
        states += 1
        longest[new], steps[new] = longest[last] + 1, {}
        p = last
        while p and word not in steps[p]:
            steps[p][word] = new
            p = link[p]
        if not p:
            above = 1
        else:
            above = q = steps[p][word]
            if longest[q] != longest[p] + 1:
                above = states
                states += 1
                longest[above], steps[above], link[above] = longest[p] + 1, dict(steps[q]), link[q]
                while p and steps[p].get(word) == q:
                    steps[p][word] = above
                    p = link[p]
                link[q] = above
                # Put the shorter strings of q into its segment, right above it.
                splay(q)
                left[above], right[above], up[above], ended[above] = left[q], q, up[q], ended[q]
                if left[q]:
                    up[left[q]] = above
                left[q], up[q] = 0, above
        link[new] = up[new] = above
        last = new

        below, x = new, above
        while x:
            splay(x)
            distance, n = i - ended[x], longest[x]
            if distance <= n:
                ends[i - n - distance + 1, distance] = i
            if right[x]:
                ended[right[x]] = ended[x]
            right[x] = below
            below, x = x, up[x]
        ended[below] = i
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items() if end - start + 1 >= least)


def repeating_stretches(hashes: np.ndarray, bounds: np.ndarray, least: int = LEAST) -> list[tuple[int, int]]:
    """Stretches (start, end) of the joined texts that hold all their runs of at least ``least`` words.

    ``bounds`` says where each text begins, and the last one ends.
    """
    span = least // 2
    part = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(part, bounds[:-1], 1)
    part = np.cumsum(part)[:-1]  # the number of each word's stretch; 0 for none
    n = max(0, len(hashes) - span + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(span):
        grams += hashes[k:k + n] * _ODD[k]
    at = np.arange(n)
    for _ in range(ROUNDS):
        at = at[(part[at] == part[at + span - 1]) & (part[at] > 0)]
        keys = mixed(grams[at] + part[at].astype(np.uint64) * _ODD[-1])
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
        at = at[np.unique(np.append(order[same], order[same + 1]))]
        # A new stretch begins where a gram neither touches nor overlaps the one before, or its stretch ended.
        covered = np.zeros(len(part) + 1, np.int64)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + span, -1)
        inside = np.cumsum(covered)[:-1] > 0
        fresh = inside & ((part != np.append(0, part[:-1])) | ~np.append(False, inside[:-1]))
        part = np.where(inside, np.cumsum(fresh), 0)
    starts = np.flatnonzero((part > 0) & (part != np.append(0, part[:-1])))
    ends = np.flatnonzero((part > 0) & (part != np.append(part[1:], 0))) + 1
    return [(a, b) for a, b in zip(starts.tolist(), ends.tolist()) if b - a >= least]


def with_runs(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``(doc_id, n_words, runs, text)`` of each row of ``documents`` (``doc_id``, ``text``).

    ``runs`` lists ``(start, length, period)``, counted in words from 0. ``text``
    keeps of each run its first period: its words, joined by one space, without
    those that any run repeats. NULL and texts without words give no runs and
    an empty text. Repeated rows and rows without a ``doc_id`` stay; other
    columns are ignored. Words are split at ASCII white space.
    """
    struct = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = utf8(part.column("text"))
            hashes, bounds = word_hashes(texts)
            split = [t.split() for t in texts]
            found = [[] for _ in texts]
            for a, b in repeating_stretches(hashes, bounds, least):
                k = int(np.searchsorted(bounds, a, side="right")) - 1
                first = a - int(bounds[k])
                number: dict[bytes, int] = {}
                stretch = [number.setdefault(w, len(number)) for w in split[k][first:first + b - a]]
                found[k] += [(first + start, length, period) for start, length, period in periodic_runs(stretch, least)]
            for k, runs in enumerate(found):
                if runs:
                    keep = np.ones(len(split[k]), bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    split[k] = [split[k][i] for i in np.flatnonzero(keep)]
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(rows, struct),
                 pa.array([b" ".join(words) for words in split], pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "text"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
