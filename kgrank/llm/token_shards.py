"""Token sequences in training order, as binary shards with a fixed stride.

Texts are tokenised, joined with an end mark behind each, and cut into sequences of
equal length.  A keyed Feistel permutation over the sequence numbers, which walks on
while it leaves the range, gives each sequence its place in training order: no list of
places is stored, and another key gives another order.  Shard k holds the places from
k x ``per_shard`` on, so place p lies at a computable offset and reading can resume
anywhere.  Ids are little-endian, 16 bits wide if the vocabulary allows.

Defined results: null and empty texts give their end mark only.  The last sequence of a
task is filled up with end marks.  Repeated rows are written as often as they occur.
An empty table gives no shards.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.llm.words import mix
from kgrank.session import scratch_path

#: How byte-pair ranks expect a text to be split first.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Sequences stored and compressed together before they get their places.
RUN = 1024
#: Longer white space is tokenised in parts of this size: the tokeniser recurses over it.
LONG_GAP = 10_000
_LONG_GAPS = re.compile(rf"(?<!\s)\s{{{LONG_GAP + 1},}}+")


def load_ranks(path: str) -> dict[bytes, int]:
    """Byte-pair ranks from a ``.tiktoken`` file: a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut_gaps(text: str) -> Iterator[str]:
    """The text in parts that hold no white space too long for the tokeniser."""
    at = 0
    for gap in _LONG_GAPS.finditer(text):
        for cut in range(gap.start() + LONG_GAP, gap.end(), LONG_GAP):
            yield text[at:cut]
            at = cut
    yield text[at:]


def place(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """Where each of ``total`` sequences stands in the order that ``key`` gives."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    found = np.array(index, np.uint64)
    out = np.arange(len(found))  # those still to be moved into the range
    while len(out):
        left, right = found[out] >> half, found[out] & low
        for turn in range(6):
            stir = mix(right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64))
            left, right = right, left ^ (stir & low)
        found[out] = (left << half) | right
        out = out[found[out] >= total]
    return found.astype(np.int64)


def _sequences(ranks, length: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        end, task = len(ranks.value), TaskContext.get().partitionId()
        pack = zstandard.ZstdCompressor(6)
        held: list[np.ndarray] = []
        size, first = 0, 0

        def stored(count: int) -> pa.RecordBatch:
            nonlocal held, size, first
            tokens = np.concatenate(held)
            whole, rest = tokens[:count * length], tokens[count * length:]
            held, size = [rest], len(rest)
            first += count
            return pa.RecordBatch.from_pydict({
                "task": pa.array([task], pa.int32()), "first": pa.array([first - count], pa.int64()),
                "n": pa.array([count], pa.int64()), "tokens": pa.array([pack.compress(whole.tobytes())], pa.binary())})

        for batch in batches:
            for text in batch.column(0):
                for part in cut_gaps(text.as_py() or ""):
                    held.append(np.array(coder.encode_ordinary(part), kind))
                    size += len(held[-1])
                held.append(np.array([end], kind))
                size += 1
                while size >= RUN * length:
                    yield stored(RUN)
        if size:
            fill = -size % length
            held.append(np.full(fill, end, kind))
            yield stored((size + fill) // length)
    return run


def _placed(starts: dict[int, int], total: int, key: int, per_shard: int, stride: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, unpack = zstandard.ZstdCompressor(3), zstandard.ZstdDecompressor()
        for batch in batches:
            for row in batch.to_pylist():
                rows = np.frombuffer(unpack.decompress(row["tokens"]), np.uint8).reshape(-1, stride)
                to = place(starts[row["task"]] + row["first"] + np.arange(row["n"]), total, key)
                order = np.argsort(to)
                shards, cuts = np.unique(to[order] // per_shard, return_index=True)
                parts = np.split(order, cuts[1:])
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array(shards, pa.int64()),
                    "places": pa.array([(to[p] % per_shard).astype("<i8").tobytes() for p in parts], pa.binary()),
                    "tokens": pa.array([pack.compress(rows[p].tobytes()) for p in parts], pa.binary())})
    return run


def shard_name(shard: int) -> str:
    return f"tokens-{shard:08d}.bin"


def _written(folder: str, total: int, per_shard: int, stride: int):
    def run(group: pa.Table) -> pa.Table:
        shard, unpack = group["shard"][0].as_py(), zstandard.ZstdDecompressor()
        count = min(per_shard, total - shard * per_shard)
        out, filled = np.zeros((count, stride), np.uint8), 0
        for places, tokens in zip(group["places"], group["tokens"], strict=True):
            to = np.frombuffer(places.as_py(), "<i8")
            out[to] = np.frombuffer(unpack.decompress(tokens.as_py()), np.uint8).reshape(-1, stride)
            filled += len(to)
        if filled != count:
            raise ValueError(f"shard {shard} has {filled} of {count} sequences")
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, data = posixpath.join(root, shard_name(shard)), out.tobytes()
        draft = f"{name}.{TaskContext.get().taskAttemptId()}"
        with store.open_output_stream(draft, compression=None) as file:
            file.write(data)
        store.move(draft, name)  # a repeated task replaces the file by an equal one
        return pa.table({"shard": [shard], "file": [shard_name(shard)], "first_place": [shard * per_shard],
                         "n_sequences": [count], "n_bytes": [len(data)], "sha256": [hashlib.sha256(data).hexdigest()]})
    return run


def write_shards(docs: DataFrame, ranks_path: str, folder: str | None = None, length: int = 2048, key: int = 1,
                 per_shard: int = 4096, text_col: str = "text") -> DataFrame:
    """Tokenise whole texts and write the shards into ``folder``; one row per shard.

    ``(shard, file, first_place, n_sequences, n_bytes, sha256)``
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "token-shards")
    folder = folder if ":/" in folder else f"file://{folder}"
    ranks = load_ranks(ranks_path)
    kind = "<u2" if len(ranks) < 1 << 16 else "<u4"
    stride = length * np.dtype(kind).itemsize
    path = scratch_path(spark, "sequences")
    docs.select(text_col).mapInArrow(_sequences(spark.sparkContext.broadcast(ranks), length, kind),
                                     "task int, first long, n long, tokens binary") \
        .write.option("compression", "none").parquet(path)
    stored = spark.read.parquet(path)
    # One number per task that tokenised.
    counts = sorted(stored.groupBy("task").agg(F.sum("n")).collect())
    starts, total = {}, 0
    for task, n in counts:
        starts[task], total = total, total + n
    placed = stored.mapInArrow(_placed(starts, total, key, per_shard, stride),
                               "shard long, places binary, tokens binary")
    report = f"{path}-report"  # stored, so that the shards are there on return and written once
    placed.groupBy("shard").applyInArrow(
        _written(folder, total, per_shard, stride),
        "shard long, file string, first_place long, n_sequences long, n_bytes long, sha256 string").write.parquet(report)
    return spark.read.parquet(report)


def read_sequences(folder: str, first: int = 0, length: int = 2048, per_shard: int = 4096,
                   kind: str = "<u2") -> Iterator[np.ndarray]:
    """The sequences in training order from place ``first`` on."""
    store, root = fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")
    shard, skip = divmod(first, per_shard)
    stride = length * np.dtype(kind).itemsize
    while store.get_file_info(name := posixpath.join(root, shard_name(shard))).is_file:
        with store.open_input_file(name) as file:
            file.seek(skip * stride)
            while data := file.read(stride):
                yield np.frombuffer(data, kind)
        shard, skip = shard + 1, 0
