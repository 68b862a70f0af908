"""Token files: an exact round trip."""

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlens.config import scratch_path
from adlens.llm.subwords import Encoder, tokenizer_json
from adlens.llm.token_files import EliasFano, read_tokens, write_tokens

TEXTS = ["", None, " ", "a", "a  b", "a   b \n c\n d", "tab\t x\n\n\ny  ", "trailing ", " lead", "é漢字 <|endoftext|> it's  'll", "x" * 3000,
         "line\r\n next    end  z", "word " * 20_000, "don't 12,345 !!", "a"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids


def test_remembered_pieces_give_the_library_s_ids(plain):
    encoder = Encoder(tokenizer_json(None))
    texts = [t or "" for t in TEXTS]
    for _ in range(2):
        assert [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode(texts)] == [plain(t) for t in texts]


def test_a_repeated_piece_is_looked_up_once(plain):
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

        def __getitem__(self, key):
            self.lookups += 1
            return super().__getitem__(key)

    encoder = Encoder(tokenizer_json(None))
    encoder.known = Counted()
    text = "over and over again " * 500 + "end"
    for _ in range(2):
        assert np.frombuffer(encoder.encode([text] * 3)[2], encoder.kind).tolist() == plain(text)
    assert encoder.known.lookups <= 2 * 5


def test_encoding_many_texts_takes_little_memory():
    encoder = Encoder(tokenizer_json(None))
    text = "some words stand here again and again " * 1000
    alone = encoder.encode([text])
    tracemalloc.start()
    try:
        got = encoder.encode([text] * 200)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert got == alone * 200
    assert peak < 10 * 200 * len(text)


def test_files_hold_every_document_in_order(spark, plain):
    rows = [(5 * k % 101, t) for k, t in enumerate(TEXTS)] + [(0, "repeated"), (0, "repeated"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, start int").repartition(3)
    write_tokens(docs, path := scratch_path(spark, "tokens"))
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((d for d, _ in rows), key=lambda d: -1 if d is None else d)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    digest = lambda ids: (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in got) == sorted((d or -1, *digest(plain(t) + [0])) for d, t in rows)


def test_empty_table(spark):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path := scratch_path(spark, "tokens"))
    assert read_tokens(spark, path).collect() == []


def test_boundaries_are_read_one_by_one_and_together():
    rng = np.random.default_rng(2)
    for values in ([], [0], [7], [0, 0, 0], np.cumsum(rng.integers(0, 900, 3000)), np.cumsum(rng.integers(0, 2, 1000)), [5, 10**6, 10**6]):
        coded = EliasFano.of(np.array(values, np.int64))
        assert coded.all().tolist() == list(values)
        assert [coded[i] for i in range(len(values))] == list(values)
    many = EliasFano.of(np.arange(1, 100_001) * 600)
    assert len(many.low) + len(many.high) + len(many.select) < 100_000 * 1.6
