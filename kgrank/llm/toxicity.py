"""Toxicity scores from subword-bag embeddings and a linear softmax.

A text is read as character 3- to 5-grams of its words, word ends included, so a
misspelt or unseen form shares most of its vectors with the known one.  The
vectors of a few consecutive words are averaged and classified by a linear
softmax; embeddings and softmax are trained together in numpy.  A text scores as
its most toxic passage, which keeps a single insult in a long text visible.  In
training, a document's label therefore goes to its own highest-scoring passages.

The model is fitted on a bounded sample of labelled rows and scores whole texts.

Defined results: null and empty texts, and texts without letters or digits, get
the score of an empty passage, which is below one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS_LOG2, DIMENSIONS = 18, 8
GRAMS = (3, 4, 5)
PASSAGE_WORDS = 6
#: Labelled rows of each class that the model is fitted on, about.
SAMPLE_ROWS = 1500
#: A missed toxic document counts as much as this many clean ones that are rejected.
MISS_COST = 3
#: Grams of the passages that one training step reads, about.
PART_GRAMS = 1 << 22
#: Grams that a training step looks up at a time, about, so that its own arrays stay small.
SLICE_GRAMS = 1 << 18

_STEP = np.uint32(0x01000193)
_CODES = np.arange(256, dtype=np.uint32) * np.uint32(2654435761) + np.uint32(97)
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_CODES[~_IN_WORD] = 0
_PIECE = 1 << 20


def passages(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece of the text: gram buckets by size and place, which of them count, passage starts."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    for at in range(0, len(raw), _PIECE):
        part = raw[at:at + _PIECE]
        n = len(part) + 1
        inside = np.zeros(n + max(GRAMS), bool)
        inside[1:n] = _IN_WORD[part]
        starts = np.flatnonzero(inside[1:n] & ~inside[:n - 1])[::PASSAGE_WORDS]
        if not len(starts):
            continue
        code = np.zeros(n + max(GRAMS), np.uint32)
        code[1:n] = _CODES[part]
        buckets, counts = np.empty((len(GRAMS), n), np.uint32), np.empty((len(GRAMS), n), bool)
        rolled, whole = code[:n] * _STEP + code[1:n + 1], inside[1:n + 1].copy()
        for k, size in enumerate(GRAMS):
            rolled = rolled * _STEP + code[size - 1:n + size - 1]
            if k:
                whole &= inside[size - 2:n + size - 2]  # only a gram's ends may lie outside the word
            buckets[k] = ((rolled ^ (rolled >> np.uint32(15))) * np.uint32(2246822519)) >> np.uint32(32 - BUCKETS_LOG2)
            counts[k] = whole
        yield buckets, counts, starts


@dataclass
class Toxicity:
    """Weight of each gram in the log odds (embeddings times softmax), and the bias."""

    weights: np.ndarray
    bias: float

    def passage_odds(self, buckets: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = (self.weights[buckets] * counts).sum(0)
        return np.add.reduceat(total, starts) / np.maximum(np.add.reduceat(counts.sum(0), starts), 1) + self.bias

    def score(self, text: str | None) -> float:
        odds = max((self.passage_odds(*piece).max() for piece in passages(text)), default=min(self.bias, -1.0))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _dealt(bags: list[np.ndarray], sizes: list[np.ndarray], label: list[int]) -> list[tuple]:
    """Passages dealt over as many parts as keep each small; ``bags`` has the grams of each text and is emptied.

    A part has its grams, passage sizes, labels, weights that make both labels equal, and
    slices of whole passages with their grams.
    """
    n = 1 + sum(map(len, bags)) // PART_GRAMS
    y, at, grams = np.repeat(np.array(label, float), [len(x) for x in sizes]), 0, [[] for _ in range(n)]
    bags.reverse()
    for size in sizes:
        bag, part = bags.pop(), np.repeat((at + np.arange(len(size))) % n, size)
        for k in range(n):
            grams[k].append(bag[part == k])
        at += len(size)
    size, parts = np.concatenate(sizes), []
    for k in range(n):
        own, toxic, joined = size[k::n], y[k::n], np.concatenate(grams[k])
        grams[k] = []
        share = np.where(toxic == 1, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
        edges = np.append(0, np.cumsum(own))
        cuts = np.append(np.unique(np.searchsorted(edges[:-1], np.arange(0, len(joined), SLICE_GRAMS))), len(own))
        slices = [(slice(a, b), slice(edges[a], edges[b])) for a, b in zip(cuts[:-1], cuts[1:]) if a < b]
        parts.append((joined, own, toxic, share, slices))
    return parts


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 5, steps: int = 25, seed: int = 3) -> Toxicity:
    """Train embeddings and softmax together by adaptive gradient steps.

    Round 0 gives every passage its document's label; later rounds give it to
    a toxic document's highest-scoring passage, and to a few of a clean one's.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKETS_LOG2, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.3, (DIMENSIONS, 2)).astype(np.float32)
    offset = np.zeros(2)
    seen_v, seen_s, seen_o = np.full(len(vectors), 1e-8), np.full(softmax.shape, 1e-8), np.full(2, 1e-8)
    model = None
    for turn in range(rounds):
        bags, sizes, label = [], [], []
        for text, y in zip(texts, toxic, strict=True):
            for buckets, counts, starts in passages(text):
                if model is None:
                    picked = range(len(starts))
                else:
                    picked = np.argsort(-model.passage_odds(buckets, counts, starts))[:1 if y else 3]
                ends = np.append(starts, buckets.shape[1])
                spans = [slice(ends[k], ends[k + 1]) for k in picked]
                own = [buckets[:, span][counts[:, span]] for span in spans]
                bags.append(np.concatenate(own))
                sizes.append(np.array([len(x) for x in own]))  # a word has one gram at least
                label.append(y)
        if not bags:
            break
        # Very many passages take turns, so that a step needs little memory.
        parts = _dealt(bags, sizes, label)
        for step in range(steps):
            grams, sizes, y, share, slices = parts[step % len(parts)]
            toward = softmax[:, 1] - softmax[:, 0]
            weights = vectors @ toward
            odds = np.concatenate([np.add.reduceat(weights[grams[span]], np.cumsum(sizes[some]) - sizes[some])
                                   for some, span in slices]) / sizes + offset[1] - offset[0]
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y) * share
            pull = np.zeros(len(vectors))
            for some, span in slices:
                np.add.at(pull, grams[span], np.repeat((error / sizes)[some], sizes[some]))
            used = np.flatnonzero(pull)
            step_s = vectors[used].T @ pull[used]
            seen_v[used] += pull[used] ** 2
            vectors[used] -= (0.5 * pull[used] / np.sqrt(seen_v[used]))[:, None] * toward[None, :]
            for table, seen, slope in ((softmax, seen_s, np.stack((-step_s, step_s), 1)),
                                       (offset, seen_o, np.array((-error.sum(), error.sum())))):
                seen += slope ** 2
                table -= 0.1 * slope / np.sqrt(seen)
        model = Toxicity((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(offset[1] - offset[0]))
    return model or Toxicity(np.zeros(1 << BUCKETS_LOG2, np.float32), -1.0)


def learn(docs: DataFrame, labels: DataFrame, learnable: Column | None = None,
          rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Toxicity:
    """Fit on about ``rows`` labelled documents of each class, chosen by their id's hash.

    ``labels`` holds the id and ``toxic`` (0 or 1); ``learnable`` narrows it.
    """
    marked = labels.filter(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull())
    marked = marked.filter(learnable) if learnable is not None else marked
    counts = dict(marked.groupBy("toxic").count().collect())
    share = F.create_map(*(F.lit(x) for y in (0, 1) for x in (y, rows / max(counts.get(y, 0), rows))))
    chosen = marked.filter(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) < share[F.col("toxic")] * (1 << 20))
    sample = docs.select(F.col(id_col), F.col(text_col).alias("_text")) \
        .join(F.broadcast(chosen.select(id_col, "toxic")), id_col) \
        .filter("_text is not null").select("_text", "toxic").toPandas()
    model = fit(sample["_text"].tolist(), sample["toxic"].to_numpy(int))
    # Both classes weigh the same in the fit; shift the odds to how common toxic rows are.
    odds = MISS_COST * (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
    model.bias += float(np.log(min(odds, 1.0)))
    return model


def score(docs: DataFrame, model: Toxicity, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with its columns and the toxicity ``name`` of each whole text, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def toxicity(texts):
        return texts.map(Toxicity(*shared.value).score)

    return docs.withColumn(name, toxicity(F.col(text_col)))
