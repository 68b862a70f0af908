"""Scores texts with a small causal self-attention model over subword ids.

The model is trained here, in numpy, on all training documents. It
predicts the class of the next subword from a window of earlier ones; a
subword's share of its class, given the class before it, completes the
probability. The most frequent
subwords are classes of their own, the others are clustered by the company
they keep. Long texts are read in overlapping windows, and each subword is
scored once, with at least ``BEFORE`` ids in view.

Subwords and their neighbours are counted in every partition and added up. The
weights are trained in a few rounds: each task improves them on its own text,
and their mean, weighted by the text behind it, starts the next round.

Beside it stands a plain word-frequency score, from counts over all training
documents. Counts of the most frequent words go to every task. The rest of the
words are joined to theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import scratch_path
from adlens.llm.batches import slices, utf8, word_hashes
from adlens.llm.subwords import encoder as encoder_of
from adlens.llm.subwords import tokenizer_json
from adlens.sources.tables import read_table

#: A training task takes at least so many steps; a small corpus is read several times for it.
STEPS = 1000
#: Windows in a step, and how often tasks that train side by side exchange their weights.
BATCH, ROUNDS = 192, 8
#: Ids in a window, and how many of them only give context.
WINDOW, BEFORE = 32, 8
SIZE, HIDDEN = 16, 32
#: Subwords with a class of their own, and classes in all.
SINGLES, CLASSES = 48, 128
#: The most frequent subwords, and one bin for the rest, tell what company a subword keeps.
BINS = 64
#: How many sightings the share without regard to the class before counts for.
PRIOR = 20
#: At most so many words have counts that every task holds.
COMMON_WORDS = 1 << 18
#: Ids that are counted at once.
HELD = 1 << 20


class Net(NamedTuple):
    """Weights of the network. ``token`` maps an id to its vector, ``share[c]`` to the log of its share of its class after class c."""

    token: np.ndarray
    place: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    hidden: np.ndarray
    hidden_shift: np.ndarray
    out: np.ndarray
    classes: np.ndarray
    share: np.ndarray


def _joined(texts: list[np.ndarray], edge: int) -> np.ndarray:
    """All id sequences in one, with ``edge`` before and after each."""
    mark = np.array([edge])
    return np.concatenate([x for t in texts for x in (mark, t)] + [mark]).astype(np.int64)


def _after(ids: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """A number for each id and the group of the id before it."""
    return ids[1:] * groups + group[ids[:-1]]


#: Places in an array, each once, and what to add there.
Part = tuple[np.ndarray, np.ndarray]


def _counter(keys: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[np.ndarray]], Iterator[Part]]:
    """Counts how often each number is among the keys of joined ids."""
    def run(parts: Iterator[np.ndarray]) -> Iterator[Part]:
        held, size = [], 0
        for ids in parts:
            held.append(keys(ids))
            size += len(ids)
            if size > HELD:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
        if held:
            yield np.unique(np.concatenate(held), return_counts=True)

    return run


def _bins(count: np.ndarray) -> np.ndarray:
    bin_of = np.full(len(count), BINS - 1)
    top = np.argsort(-count, kind="stable")[:BINS - 1]
    bin_of[top] = np.arange(len(top))
    return bin_of


def _classes(count: np.ndarray, company: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and class of each id, from its count and how often each bin stands before and after it."""
    size, top = len(count), np.argsort(-count, kind="stable")
    company = (company / (count[:, None] + 2)).astype(np.float32)
    np.sqrt(company, out=company)
    middle = company[count > 0].mean(0) if count.any() else 0
    company[count > 0] -= middle
    _, axes = np.linalg.eigh((company * count[:, None].astype(np.float32)).T @ company)
    features = (company @ axes[:, -SIZE:]).astype(np.float32)
    features /= np.abs(features).max() + 1e-6
    classes = np.empty(size, np.int64)
    classes[top[:SINGLES]] = np.arange(min(SINGLES, size))
    rest = top[SINGLES:]
    near, centres = rest, features[rest[:CLASSES - SINGLES]]
    for _ in range(8 if len(rest) else 0):
        near = (features[rest] @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        weight = np.bincount(near, count[rest] + 1e-3, len(centres))
        for d in range(SIZE):
            centres[:, d] = np.bincount(near, features[rest, d] * (count[rest] + 1e-3), len(centres)) / np.maximum(weight, 1e-9)
    classes[rest] = SINGLES + near
    return features, classes


def _shares(count: np.ndarray, classes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Logs of each id's share of its class, by the class before; ``after`` counts ids by that class."""
    share = (count + 0.5) / np.bincount(classes, count + 0.5, CLASSES)[classes]
    logs = np.empty((CLASSES, len(count)), np.float32)
    for c in range(CLASSES):
        logs[c] = np.log((after[:, c] + PRIOR * share) / (np.bincount(classes, after[:, c], CLASSES)[classes] + PRIOR))
    return logs


def _attention(net: Net, windows: np.ndarray, first: int) -> tuple:
    """What each place from ``first`` on makes of itself and all places before it."""
    x = net.token[windows] + net.place
    q, k, v = x[:, first:] @ net.query, x @ net.key, x @ net.value
    looks = np.exp(np.minimum(q @ k.transpose(0, 2, 1) / np.float32(SIZE**0.5), 60)) * np.tri(WINDOW, dtype=np.float32)[first:]
    looks /= looks.sum(-1, keepdims=True)
    h = (x[:, first:] + looks @ v).reshape(-1, SIZE)
    u = np.maximum(h @ net.hidden + net.hidden_shift, 0)
    made = np.concatenate([h, u, np.ones((len(h), 1), np.float32)], 1)
    odds = made @ net.out
    np.clip(odds, -60, 60, out=odds)
    return x, q, k, v, looks, made, np.exp(odds, out=odds)


#: ``out`` weighs the attended vector, the hidden layer and a constant.
_SHAPES = {"features": (SIZE, SIZE), "class": (CLASSES, SIZE), "place": (WINDOW, SIZE), "query": (SIZE, SIZE), "key": (SIZE, SIZE), "value": (SIZE, SIZE),
           "hidden": (SIZE, HIDDEN), "hidden_shift": (HIDDEN,), "out": (SIZE + HIDDEN + 1, CLASSES)}
_ENDS = np.cumsum([int(np.prod(shape)) for shape in _SHAPES.values()])


def _named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the parts of ``flat`` by name."""
    return {name: x.reshape(shape) for (name, shape), x in zip(_SHAPES.items(), np.split(flat, _ENDS[:-1]))}


def _net(w: dict[str, np.ndarray], features: np.ndarray, kinds: np.ndarray, classes: np.ndarray, share: np.ndarray) -> Net:
    """The network for tokens with these features and classes (``kinds``)."""
    return Net(features @ w["features"] + w["class"][kinds], *(w[k] for k in Net._fields[1:-2]), classes, share)


def _slopes(w: dict[str, np.ndarray], windows: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Gradient of the mean loss over windows of ``WINDOW`` ids and the one that follows."""
    seen, targets = windows[:, :-1].ravel(), classes[windows[:, 1:].ravel()]
    own, kinds = features[seen], classes[seen]
    n = _net(w, own, kinds, classes, own)
    x, q, k, v, looks, made, error = _attention(n, np.arange(len(seen)).reshape(-1, WINDOW), 0)
    error /= error.sum(1, keepdims=True)
    error[np.arange(len(targets)), targets] -= 1
    error /= len(targets)
    back = error @ n.out.T
    du = back[:, SIZE:-1] * (made[:, SIZE:-1] > 0)
    dh = back[:, :SIZE] + du @ n.hidden.T
    g = {"out": made.T @ error, "hidden": made[:, :SIZE].T @ du, "hidden_shift": du.sum(0)}
    dh = dh.reshape(x.shape)
    dv, dl = looks.transpose(0, 2, 1) @ dh, dh @ v.transpose(0, 2, 1)
    dl = looks * (dl - (looks * dl).sum(-1, keepdims=True)) / np.float32(SIZE**0.5)
    dq, dk = dl @ k, dl.transpose(0, 2, 1) @ q
    flat = x.reshape(-1, SIZE)
    g |= {name: flat.T @ d.reshape(-1, SIZE) for name, d in (("query", dq), ("key", dk), ("value", dv))}
    dx = dh + dq @ n.query.T + dk @ n.key.T + dv @ n.value.T
    g["place"], dx = dx.sum(0), dx.reshape(-1, SIZE)
    g["features"] = own.T @ dx
    g["class"] = np.stack([np.bincount(kinds, dx[:, d], CLASSES) for d in range(SIZE)], 1)
    return np.concatenate([g[name].ravel() for name in _SHAPES]).astype(np.float32)


def _windows(parts: Iterator[np.ndarray], edge: int, held: int) -> Iterator[np.ndarray]:
    """Joined ids as windows in which each id is once to be predicted, about ``held`` windows at a time."""
    rest, some = np.array([edge]), []
    for ids in parts:
        ids = np.append(rest, ids[1:])
        if n := (len(ids) - 1) // WINDOW:
            some.append(np.lib.stride_tricks.sliding_window_view(ids, WINDOW + 1)[::WINDOW].astype(np.int32))
        rest = ids[n * WINDOW:]
        if sum(map(len, some)) >= held:
            yield np.concatenate(some)
            some = []
    if len(rest) > 1:
        some.append(np.pad(rest, (WINDOW + 1 - len(rest), 0), constant_values=edge)[None].astype(np.int32))
    if some:
        yield np.concatenate(some)


def _learned(sums: Callable[..., np.ndarray], size: int, steps: int) -> Net:
    """Train on ids below ``size``, the last of which opens and closes each text.

    ``sums(run, length, tasks)`` applies ``run`` to the joined ids of each part
    of the corpus, of at most ``tasks`` parts, and adds up all that it returns
    in an array of ``length`` numbers.
    """
    count = sums(_counter(lambda ids: ids[1:]), size)
    bin_of = _bins(count)
    # Reversed, the id after comes before.
    sides = [sums(_counter(lambda ids, way=way: _after(ids[::way], bin_of, BINS)), size * BINS).reshape(size, BINS) for way in (1, -1)]
    features, classes = _classes(count, np.concatenate(sides, 1))
    del sides
    share = _shares(count, classes, sums(_counter(lambda ids: _after(ids, classes, CLASSES)), size * CLASSES).reshape(size, CLASSES))

    rng = np.random.default_rng(0)
    known = np.bincount(classes, count, CLASSES) + 1.0
    scale = {"place": 0.3, "out": 0.1, "hidden_shift": 0}
    first = {name: rng.normal(size=shape) / shape[0] ** 0.5 * scale.get(name, 1) for name, shape in _SHAPES.items()}
    first["out"][-1] = np.log(known / known.sum())
    # Weights, the running means of their slopes and of the squares, and the steps taken.
    state = np.zeros(3 * _ENDS[-1] + 1)
    state[:_ENDS[-1]] = np.concatenate([x.ravel() for x in first.values()])
    batches = -(-int(count.sum()) // (WINDOW * BATCH))
    tasks = max(1, batches // max(1, steps))
    rounds, times = ROUNDS if tasks > 1 else 1, -(-steps // batches) if batches else 0

    def improve(turn: int, state: np.ndarray) -> Callable[[Iterator[np.ndarray]], Iterator[Part]]:
        def run(parts: Iterator[np.ndarray]) -> Iterator[Part]:
            w, mean, spread = state[:-1].astype(np.float32).reshape(3, -1)
            step, done, rng, read = state[-1], 0, np.random.default_rng(turn), 0
            for windows in _windows(parts, size - 1, steps * BATCH):
                windows = windows[turn::rounds]
                read += len(windows)
                for _ in range(max(1, times)):
                    order = rng.permutation(len(windows))
                    for at in range(0, len(order), BATCH):
                        slope = _slopes(_named(w), windows[order[at:at + BATCH]], features, classes)
                        step, done = step + 1, done + 1
                        progress = (turn + min(1, done * tasks * rounds / (batches * times + 1))) / rounds
                        mean = 0.9 * mean + 0.1 * slope
                        spread = 0.99 * spread + 0.01 * slope**2
                        w = w - np.float32(0.01 * min(1, 2 * (1 - progress)) / (1 - 0.9**step)) * mean / (np.sqrt(spread / np.float32(1 - 0.99**step)) + np.float32(1e-8))
            yield np.arange(len(state) + 1), read * np.concatenate([w, mean, spread, [step, 1]])

        return run

    for turn in range(rounds if batches else 0):
        total = sums(improve(turn, state), len(state) + 1, tasks)
        state = total[:-1] / total[-1] if total[-1] else state
    return _net(_named(state[:_ENDS[-1]].astype(np.float32)), features, classes, classes, share)


def fit(texts: list[np.ndarray], size: int, steps: int = STEPS) -> Net:
    """Train on id sequences below ``size`` held in memory; ``size`` itself opens and closes each."""
    ids = _joined(texts, size)

    def sums(run: Callable[[Iterator[np.ndarray]], Iterator[Part]], length: int, tasks: int = 1) -> np.ndarray:
        total = np.zeros(length)
        for places, values in run(iter([ids])):
            total[places] += values
        return total

    return _learned(sums, size + 1, steps)


def score(net: Net, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each id sequence, its end included."""
    edge, fresh = len(net.token) - 1, WINDOW - BEFORE
    # Each text gets room for its context ids and for whole steps of fresh ones.
    steps = np.array([-(-(len(t) + 1) // fresh) for t in texts])
    room = steps * fresh + BEFORE + 1
    begins = np.cumsum(room) - room
    flat = np.full(int(room.sum()), edge, np.int64)
    for begin, text in zip(begins, texts):
        flat[begin + BEFORE + 1:begin + BEFORE + 1 + len(text)] = text
    of = np.repeat(np.arange(len(texts)), steps)
    step = np.arange(len(of)) - np.repeat(np.cumsum(steps) - steps, steps)
    starts = begins[of] + step * fresh
    counted = np.arange(fresh) + (step * fresh)[:, None] <= np.array([len(t) for t in texts])[of][:, None]
    total = np.zeros(len(texts))
    for at in range(0, len(starts), 256):
        some = starts[at:at + 256]
        *_, odds = _attention(net, flat[some[:, None] + np.arange(WINDOW)], BEFORE)
        target = flat[some[:, None] + np.arange(BEFORE + 1, WINDOW + 1)].ravel()
        before = net.classes[flat[some[:, None] + np.arange(BEFORE, WINDOW)].ravel()]
        chance = np.log(odds[np.arange(len(target)), net.classes[target]] / odds.sum(1)) + net.share[before, target]
        total += np.bincount(of[at:at + 256], (chance.reshape(-1, fresh) * counted[at:at + 256]).sum(1), len(texts))
    return total / np.log(10)


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs, for the hashes of all words of column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches, "text"):
            held.append(word_hashes([t.lower() for t in utf8(part.column("text"))])[0])
            size += len(held[-1])
            if size > 2_000_000:
                yield summed(held)
                held, size = [], 0
        if held:
            yield summed(held)

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(counts: DataFrame, limit: int | None = None) -> DataFrame:
    """The most frequent words of ``(word, n)``: all that occur at least 2^k times, for the least k that leaves no more than ``limit``."""
    bits, left, least = F.length(F.bin("n")), COMMON_WORDS if limit is None else limit, 64
    for size, words in sorted(counts.groupBy(bits).count().collect(), reverse=True):
        left -= words
        if left < 0:
            break
        least = size
    return counts.where(bits >= least)


def train(encoded: DataFrame, size: int, kind: np.dtype) -> Net:
    """Fit the attention model on all rows of column ``ids``: binary sequences of type ``kind``, of ids below ``size``."""
    def sums(run: Callable[[Iterator[np.ndarray]], Iterator[Part]], length: int, tasks: int | None = None) -> np.ndarray:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder_of.cache_clear()  # a worker that has encoded texts gives that memory back
            for places, values in run(_joined([np.frombuffer(x, kind) for x in part.column("ids").to_pylist()], size) for part in slices(batches, "ids")):
                yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(values, pa.float64())], names=["place", "value"])

        rows = encoded.select("ids")
        rows = (rows.coalesce(tasks) if tasks else rows).mapInArrow(task, "place int, value double")
        found = rows.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(length)
        total[found["place"].to_numpy()] = found["value"].to_numpy()
        return total

    return _learned(sums, size + 1, STEPS)


def language_scores(documents: DataFrame, training: Column, tokenizer: str | None = None) -> DataFrame:
    """Word-frequency and attention scores of each row of ``documents`` (``doc_id``, ``text``).

    Rows where ``training`` holds are learned from. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.
    NULL texts are empty and hold the end alone. Repeated rows stay.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    learned = docs.where(training)
    count_words(learned).write.parquet(path := scratch_path(spark, "word-counts"))
    counts = spark.read.parquet(path)
    ends = learned.count()
    words, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    words, total = words + (ends > 0), total + ends
    common = common_words(counts).toPandas().sort_values("word")
    definition = tokenizer_json(tokenizer)
    sent = spark.sparkContext.broadcast((definition, common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, common, times = sent.value
        encoder, logs = encoder_of(definition), np.log10(times + 0.5)
        for part in slices(batches, "text"):
            hashes, bounds = word_hashes([t.lower() for t in utf8(part.column("text"))])
            hashes = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
            found = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
            sums = np.append(0, np.cumsum(np.where(found, logs[at], 0) if len(common) else np.zeros(len(hashes))))
            known = np.append(0, np.cumsum(found))
            rare = pa.ListArray.from_arrays(pa.array((bounds - known[bounds]).astype(np.int32)), pa.array(hashes[~found]))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), part.column("learned"), pa.array(np.diff(bounds)), pa.array(np.diff(known[bounds])),
                 pa.array(np.diff(sums[bounds])), rare, pa.array(encoder.encode(part.column("text").to_pylist()), pa.binary())],
                names=["row", "doc_id", "learned", "n_words", "n_common", "common_sum", "rare", "ids"])

    docs.select("*", training.alias("learned"), F.monotonically_increasing_id().alias("row")).mapInArrow(
        encode, "row long, doc_id long, learned boolean, n_words long, n_common long, common_sum double, rare array<long>, ids binary",
    ).write.parquet(path := scratch_path(spark, "subwords"))
    encoded = spark.read.parquet(path)
    encoder = encoder_of(definition)
    kind = encoder.kind
    model = spark.sparkContext.broadcast(train(encoded.where("learned"), encoder.tokenizer.get_vocab_size(), kind))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids"):
            scores = score(model.value, [np.frombuffer(x, kind) for x in part.column("ids").to_pylist()])
            yield part.drop_columns(["ids"]).append_column("score", pa.array(scores))

    scored = encoded.select("row", "doc_id", "n_words", "n_common", "common_sum", "ids").mapInArrow(
        rate, "row long, doc_id long, n_words long, n_common long, common_sum double, score double")
    scored.write.parquet(path := scratch_path(spark, "language-scores"))
    scored = spark.read.parquet(path)
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"))
    either = lambda c: F.coalesce(c, F.lit(0))
    n_tokens = F.col("n_words") + 1
    base = F.col("common_sum") + either("rare_sum") + float(np.log10(ends + 0.5)) - n_tokens * float(np.log10(total + 0.5 * (words + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", n_tokens.alias("n_tokens"), (F.col("n_common") + either("n_rare") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document with both scores; a fifth of the documents is held out of all learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = language_scores(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
