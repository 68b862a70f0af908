"""Packing against the library's own encoding, an exhaustive fill, and the rules of a sequence."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlens.llm import packing, subwords

TEXTS = [(1, "One short line."), (2, None), (3, ""), (4, "word " * 5000), (None, "no id"), (5, "One short line."),
         (5, "One short line."), (6, "<|endoftext|> spelt out"), (7, "tab\t then  blanks \n\n end ")]


def test_best_fill_is_the_closest_sum():
    rng = random.Random(3)
    for _ in range(300):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(0, 7))]
        room = rng.randint(0, 30)
        taken = packing.best_fill({n: lengths.count(n) for n in lengths}, room)
        assert all(times <= lengths.count(n) for n, times in taken.items())
        sums = {sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k)}
        assert sum(n * times for n, times in taken.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("sizes", [[], [1], [16], [17, 40], [5] * 20, [15] * 7, list(range(1, 40)), [3, 1000]])
def test_every_token_is_in_one_sequence(sizes):
    seen = defaultdict(list)
    lengths = []
    for sequence in packing.pack(sizes, 16):
        lengths.append(sum(b - a for _, a, b in sequence))
        for k, a, b in sequence:
            assert a < b
            seen[k] += range(a, b)
    assert {k: sorted(x) for k, x in seen.items()} == {k: list(range(n)) for k, n in enumerate(sizes)}
    assert all(n == 16 or n & (n - 1) == 0 for n in lengths)
    assert sum(n < 16 for n in lengths) <= 4


def test_pieces_join_to_the_librarys_ids(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS], "doc_id long, text string, offset string, start int")
    rows = packing.packed(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((i or 0, [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END]) for i, t in TEXTS)
    pieces = sorted((r["doc_id"] or 0, r["start"], r["sequence_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows)
    for doc_id, group in itertools.groupby(want, key=lambda x: x[0]):
        texts = [ids for _, ids in group]
        got = [p for p in pieces if p[0] == doc_id]
        assert sum(len(p[3]) for p in got) == sum(map(len, texts))
        if len(texts) == 1:
            assert [x for p in got for x in p[3]] == texts[0]
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 2048 or int(ends[-1]).bit_count() == 1


def test_empty_table(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_with_any_blank_before_a_space_have_the_librarys_ids():
    encoder = subwords.Encoder(subwords.tokenizer_json(None))
    blanks = [chr(c) for c in range(0x110000) if chr(c).isspace()]
    texts = [f"one{a} two{b}three  four" for a in blanks for b in ("", " ", "\n")] + [f"one{a} two" for a in blanks] + ["a b<|endoftext|> c"]
    want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode(texts)] == [e.ids for e in want]
