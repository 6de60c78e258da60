"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors become whole numbers and are cut into equal parts, and every part position has a codebook of its own, which
Lloyd's algorithm improves: assign each part to its nearest entry, then move each entry to the mean of its parts.

Most entries come to rest early, so a round compares only what may have changed. Each part keeps its entry and the exact
distance to it. If that entry has not moved, no other resting entry can have become nearer, and only the moved ones are
compared with the stored distance. A part whose own entry has moved is compared with all entries. Distances are whole
numbers, so ties are exact and go to the lower number.

The codebooks are small at any number of vectors and travel with the tasks; vectors are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelspark.llm.storage import stored

SCALE = 256  # a component of 1.0 becomes this number
LIMIT = 1 << 24  # of a whole-number component; squared distances then fit 64 bits
BATCH_NUMBERS = 1 << 20  # components handled at once


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The exact squared distance of each row of ``parts`` to each row of ``entries``."""
    total = np.zeros((len(parts), len(entries)), np.int64)
    for k in range(parts.shape[1]):
        apart = parts[:, k, None] - entries[None, :, k]
        total += apart * apart
    return total


def _scan(parts: np.ndarray, entries: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the ``numbers``-ed entries to each part, the lowest of equals, and its distance."""
    found = squared_distances(parts, entries[numbers])
    best = found.argmin(axis=1)
    return numbers[best], found[np.arange(len(parts)), best]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray) -> None:
    """Bring ``code`` and ``distance`` of one part position up to date after the ``moved`` entries have changed."""
    rescan = moved[code]
    if rescan.any():
        code[rescan], distance[rescan] = _scan(parts[rescan], entries, np.arange(len(entries)))
    active, resting = np.flatnonzero(moved), np.flatnonzero(~rescan)
    if len(active) and len(resting):
        rival, gap = _scan(parts[resting], entries, active)
        nearer = (gap < distance[resting]) | (gap == distance[resting]) & (rival < code[resting])
        code[resting[nearer]], distance[resting[nearer]] = rival[nearer], gap[nearer]


def _numbers(lists: pa.ListArray, size: int) -> np.ndarray:
    """Vectors of ``size`` components as whole numbers."""
    if any(length != size for length in np.unique(lists.value_lengths().to_numpy())):
        raise ValueError(f"all vectors must have the same length, here {size}")
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if not np.issubdtype(values.dtype, np.integer):
        values = np.floor(values.astype(np.float64) * SCALE)
        if len(values) and np.abs(values).max() > LIMIT:
            raise ValueError(f"a component is beyond {LIMIT // SCALE}")
    return values.astype(np.int64).reshape(-1, size)


def _assigned(vectors: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` and ``distances`` for the codebooks ``books``."""
    parts, _, width = books.shape
    first = "code" not in vectors.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BATCH_NUMBERS // (parts * width))
        for whole in batches:
            for k in range(0, whole.num_rows, step):
                batch = whole.slice(k, step)
                rows = batch.num_rows
                values = _numbers(batch.column(2), parts * width)
                if first:
                    code, distances = np.zeros((rows, parts), np.int64), np.zeros((rows, parts), np.int64)
                else:
                    code = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(rows, parts).astype(np.int64)
                    distances = batch.column(4).flatten().to_numpy(zero_copy_only=False).reshape(rows, parts).copy()
                for p in range(parts):
                    reassign(values[:, p * width:(p + 1) * width], books[p], moved[p], code[:, p], distances[:, p])
                ends = np.arange(rows + 1, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1),
                    pa.ListArray.from_arrays(ends * (parts * width), values.astype(np.int32).ravel()),
                    pa.array([c.tobytes() for c in code.astype(np.uint8)], pa.binary()),
                    pa.ListArray.from_arrays(ends * parts, distances.ravel())],
                    ["vec_id", "label", "numbers", "code", "distances"])

    schema = T.StructType([*vectors.schema.fields[:2], T.StructField("numbers", T.ArrayType(T.IntegerType())),
                           T.StructField("code", T.BinaryType()), T.StructField("distances", T.ArrayType(T.LongType()))])
    return vectors.mapInArrow(work, schema)


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean over the parts assigned to it, rounded down; an entry without parts stays as it is.

    Every task sends one sum for each component of the codebooks, however many vectors it has read.
    """
    parts, entries, width = books.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _numbers(batch.column(0), parts * width)
            code = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            for p in range(parts):
                counts[p] += np.bincount(code[:, p], minlength=entries)
                for k in range(width):
                    sums[p, :, k] += np.bincount(code[:, p], values[:, p * width + k], entries).astype(np.int64)
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts.ravel(), width)[used])],
            ["place", "total", "many"])

    sums = assigned.select("numbers", "code").mapInArrow(work, "place bigint, total bigint, many bigint")
    means = books.copy().ravel()
    for row in sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("many").alias("many")).collect():
        means[row.place] = row.total // row.many  # as many rows as the codebooks have components
    return means.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks that they refer to.

    The table has ``vec_id``, ``label``, ``code`` (a byte for each part) and ``distances`` (of each part to its entry, squared).
    The codebooks are an array of parts x entries x components. They begin with the vectors of the smallest
    ``vec_id``, equal ids in order of their components; fewer vectors than ``entries`` give as many entries.

    Vectors that are missing, or have a missing or non-finite component, are left out; repeated rows are coded each time;
    an empty table gives no codes and empty codebooks. Further columns are not read. Vectors of different lengths, or of a
    length that ``parts`` does not divide, are an error, and so are components beyond 65,536.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has a byte for each part, so a codebook has 1 to 256 entries")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding").filter(F.col("embedding").isNotNull() & whole)
    first = kept.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).toArrow()
    size = len(first["embedding"][0]) if first.num_rows else parts
    if not size or size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    start = _numbers(first["embedding"].combine_chunks(), size)
    books = np.ascontiguousarray(start.reshape(len(start), parts, size // parts).transpose(1, 0, 2))

    assigned = stored(_assigned(kept, books, np.ones(books.shape[:2], bool)), "vector-codes")
    for _ in range(rounds):
        means = _means(assigned, books)
        moved, books = (means != books).any(axis=2), means
        if not moved.any():
            break
        assigned = stored(_assigned(assigned, books, moved), "vector-codes")
    return assigned.select("vec_id", "label", "code", "distances"), books


def restored(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id`` and the approximate ``embedding`` that each ``code`` stands for."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [books[np.arange(len(books)), np.frombuffer(c, np.uint8)].ravel() / SCALE for c in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.list_(pa.float32()))], ["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(work, "vec_id bigint, embedding array<float>")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and squared error of every vector of the embeddings table, the error of its label, and the codebooks' checksum."""
    codes, books = compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, d: total + d)
    found = codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), error.alias("error"))
    by_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, found["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
