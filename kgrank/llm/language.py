"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter trigrams.  Each language
is described by a few centroids, clustered from its own texts, so that different
kinds of text in one language do not blur each other.  A text takes the language of
the centroid with the largest cosine; texts farther from it than nearly all of that
centroid's own texts are flagged as rejected.

The centroids are fitted on a bounded sample of labelled rows; whole texts are read,
both there and in prediction.

Defined results: null texts and texts without letters get ``und`` and score 0.  With
no labelled rows, every text does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS_LOG2 = 12
CENTROIDS = 4
#: Labelled rows of each language that the centroids are fitted on, about.
SAMPLE_ROWS = 400
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(97, 123), *range(128, 256)]] = True
_PIECE = 1 << 20


def trigrams(text: str | None) -> np.ndarray | None:
    """Counts of hashed trigrams of letters and word ends; None for a text without letters."""
    if text is None or not _LETTER.search(text):
        return None
    raw = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    total = np.zeros(1 << BUCKETS_LOG2)
    for at in range(0, len(raw), _PIECE):
        part = raw[at:at + _PIECE]
        letter = _LETTERS[part]
        kept = letter.copy()
        kept[1:] |= letter[:-1]  # one mark behind each word
        code = np.concatenate(([0], np.where(letter, part, 0)[kept], [0])).astype(np.uint32)
        rolled = (code[:-2] << np.uint32(16)) | (code[1:-1] << np.uint32(8)) | code[2:]
        bucket = (rolled * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS_LOG2)
        total += np.bincount(bucket, minlength=len(total))
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class Languages:
    """Inverse document frequencies, and each centroid with its language and reach."""

    idf: np.ndarray
    centroids: np.ndarray
    names: list[str]
    reach: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, the cosine to its nearest centroid, and whether that is too far."""
        counts = trigrams(text)
        if counts is None or not self.names:
            return UNKNOWN, 0.0, True
        near = self.centroids @ _unit(np.log1p(counts) * self.idf)
        best = int(near.argmax())
        return self.names[best], float(min(max(near[best], 0.0), 1.0)), bool(near[best] < self.reach[best])


def _clusters(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; each next seed is the row farthest from the seeds so far."""
    seeds = _unit(rows.mean(0, keepdims=True))
    while len(seeds) < min(k, len(rows)):
        seeds = np.vstack((seeds, rows[(rows @ seeds.T).max(1).argmin()]))
    for _ in range(10):
        home = (rows @ seeds.T).argmax(1)
        seeds = _unit(np.stack([rows[home == j].mean(0) if (home == j).any() else seeds[j] for j in range(len(seeds))]))
    home = (rows @ seeds.T).argmax(1)
    used = np.unique(home)
    reach = np.array([np.quantile((rows[home == j] @ seeds[j]), 0.01) * 0.8 for j in used])
    return seeds[used], reach


def fit(counts: np.ndarray, langs: list[str]) -> Languages:
    """Centroids from trigram counts, one row a text, and the texts' languages."""
    if not len(counts):
        return Languages(np.ones(1 << BUCKETS_LOG2), np.zeros((0, 1 << BUCKETS_LOG2)), [], np.zeros(0))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    rows, langs = _unit(np.log1p(counts) * idf), np.array(langs)
    names, centroids, reach = [], [], []
    for lang in np.unique(langs):
        own, far = _clusters(rows[langs == lang], CENTROIDS)
        names += [str(lang)] * len(own)
        centroids.append(own)
        reach.append(far)
    return Languages(idf, np.vstack(centroids), names, np.concatenate(reach))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(lang.as_py(), trigrams(text.as_py())) for lang, text in zip(*batch.columns, strict=True)]
        kept = [(lang, counts.astype("<f4").tobytes()) for lang, counts in found if counts is not None]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in kept], pa.string()),
                                          pa.array([x[1] for x in kept], pa.binary())], ["lang", "counts"])


def learn(docs: DataFrame, learnable: Column | None = None, rows: int = SAMPLE_ROWS,
          lang_col: str = "lang", text_col: str = "text") -> Languages:
    """Fit on about ``rows`` texts of each language, chosen by their text's hash.

    ``learnable`` narrows the rows that may be learnt from.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.filter(learnable) if learnable is not None else known
    counts = dict(known.groupBy(lang_col).count().collect())
    if not counts:
        return fit(np.zeros((0, 1 << BUCKETS_LOG2)), [])
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows / n))))
    chance = F.pmod(F.xxhash64(text_col), F.lit(1 << 20)) / (1 << 20)
    sample = known.filter(chance < share[F.col(lang_col)]).select(lang_col, text_col) \
        .mapInArrow(_count_rows, "lang string, counts binary").toPandas()
    table = np.frombuffer(b"".join(sample["counts"]), "<f4").reshape(-1, 1 << BUCKETS_LOG2)
    return fit(table, sample["lang"].tolist())


def identify(docs: DataFrame, model: Languages, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.idf, model.centroids, model.names, model.reach))

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts):
        import pandas as pd

        languages = Languages(*shared.value)
        return pd.DataFrame([languages.predict(x) for x in texts], columns=["lang_pred", "score", "rejected"])

    return docs.withColumn("_found", nearest(F.col(text_col))).select(*docs.columns, "_found.*")
