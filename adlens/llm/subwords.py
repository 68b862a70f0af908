"""Subword ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces whose ids a worker process remembers from task to task. Frequent ones come first and so stay.
CACHE = 400_000
#: New pieces that go to the library in one string; a call costs more than a piece does.
JOINED = 500
#: Characters that are split into pieces at once; a piece takes many times its length in memory.
SPLIT = 1 << 20
#: All white space; none lies beyond U+3000.
BLANKS = re.findall(r"\s", "".join(map(chr, range(0x3001))))


def tokenizer_json(path: str | None) -> str:
    """The tokenizer's definition; ``path`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer whose words take the space before them.

    Such a tokenizer never joins what stands before a space to what follows, so
    pieces between spaces are encoded once and remembered. Texts for which that
    does not hold go to the library whole: those with a blank before a space,
    and those that spell out an added token, such as an end-of-text mark.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: Bytes that each id stands for: one for each character of its name.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for name, k in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.sizes[k] = len(name)
        added = [token["content"] for token in json.loads(definition).get("added_tokens") or []]
        #: What a text must not hold to be cut. Plain searches for each take less time than one pattern for all.
        self.whole = [*(blank + " " for blank in BLANKS), *added]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece with a space before it. Pieces hold no space, so each space begins one."""
        joined = [" " + " ".join(pieces[k:k + JOINED]) for k in range(0, len(pieces), JOINED)]
        ids = np.frombuffer(b"".join(self._encode(joined)), self.kind)
        ends = np.append(np.flatnonzero(np.frombuffer("".join(joined).encode(), np.uint8) == 32)[1:], self.sizes[ids].sum())
        cuts = (np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="right") * self.kind.itemsize).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian integers of type ``kind``."""
        ids, start, size = [], 0, 0
        for k, text in enumerate(texts):
            if size and size + len(text) > SPLIT:
                ids += self._encode_split(texts[start:k])
                start, size = k, 0
            size += len(text)
        return ids + self._encode_split(texts[start:])

    def _cuttable(self, text: str) -> bool:
        # One character is found many times faster than two, and most marks' first ones are rare.
        return not any(mark[0] in text and mark in text for mark in self.whole)

    def _encode_split(self, texts: list[str]) -> list[bytes]:
        # Without a space before it, a text's first piece has ids of its own.
        cuts = [t.partition(" ") if self._cuttable(t) else (t, "", "") for t in texts]
        firsts = self._encode([first for first, _, _ in cuts])
        pieces = pc.split_pattern(pa.array([rest if space else None for _, space, rest in cuts], pa.large_string()), " ")
        # Each different piece is looked up once, however often it occurs.
        places = pieces.flatten().dictionary_encode()
        different = places.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        ids = list(map(self.known.get, different))
        new = [piece for piece, found in zip(different, ids) if found is None]
        if new:
            encoded = self._encode_pieces(new)
            self.known.update(zip(new[:max(0, CACHE - len(self.known))], encoded))
            following = iter(encoded)
            ids = [next(following) if found is None else found for found in ids]
        joined = pa.array(ids, pa.large_binary()).take(places.indices)
        counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
        sizes = np.append(0, np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False)))
        ends = sizes[np.append(0, np.cumsum(counts))].tolist()
        data = joined.buffers()[2].to_pybytes() if len(joined) else b""
        return [first + data[a:b] for first, a, b in zip(firsts, ends, ends[1:])]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The process's encoder for this definition."""
    return Encoder(definition)
