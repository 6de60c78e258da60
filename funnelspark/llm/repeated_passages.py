"""Passages that documents share, found with an enhanced suffix array, and their removal.

A passage counts from ``LENGTH`` bytes on. The work has two steps, since suffixes of all texts can't be sorted in one place:

1. *Anchors.* In each run of ``LENGTH`` bytes, the short string with the smallest hash is an anchor. Equal runs
   have the same anchor, so two documents can only share a passage around an anchor that both have. Each anchor is sent
   with a hash of its surroundings (all runs that hold it). Where a document with a smaller id has the same surroundings, they are repeated as a whole.
2. *Suffix array.* Anchors with different surroundings stand where a shared passage begins or ends. The suffixes from these anchors are sorted, and a scan
   with a stack finds the intervals of the array with a common prefix. In each, the texts before the anchors
   are sorted and scanned in the same way: where they differ, the repeat can't be extended to the left. So each
   result is a maximal repeat with all its occurrences, not just neighbours in the array.

Texts are UTF-8 bytes, and matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.shingles import mix
from funnelspark.llm.storage import stored

LENGTH = 50
ANCHOR = 20
BEFORE = LENGTH - ANCHOR  # a run that holds an anchor starts at most so many bytes before it
_SLICE = 1 << 20

_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, 1 << k, 1 << 64)) for k in range(32)]


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes, put together from runs of 1, 2, 4, ... bytes."""
    part, total, done, k = _BYTES[data], None, 0, 0
    while size >> k:
        if size >> k & 1:
            many = len(data) - done - (1 << k) + 1
            if many <= 0:
                return np.empty(0, np.uint64)
            total = part[:many] if total is None else total[:many] * _FACTORS[k] + part[done:done + many]
            done += 1 << k
        k += 1
        if size >> k:
            half = 1 << k - 1
            part = part[:-half] * _FACTORS[k - 1] + part[half:]
    return mix(total)


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours."""
    many, reach = len(values) - size + 1, 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:many], values[size - reach:size - reach + many])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash, and hash of the surroundings of every anchor of a text."""
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64))]
    if len(data) >= LENGTH:
        for begin in range(0, len(data), _SLICE):
            first = max(0, begin - 2 * LENGTH)
            part = data[first:begin + _SLICE + 2 * LENGTH]
            if len(part) < LENGTH:
                continue  # the slice before has reached these bytes
            hashes = window_hashes(part, ANCHOR)
            edge = np.zeros(BEFORE, np.uint64)
            least = np.concatenate([edge, sliding_least(hashes, BEFORE + 1), edge])
            at = np.flatnonzero(hashes == ~sliding_least(~least, BEFORE + 1))
            at = at[(at + first >= begin) & (at + first < begin + _SLICE)]
            beyond = np.full(BEFORE, 255, np.uint8)  # no byte of UTF-8: marks the end of a text
            around = window_hashes(np.concatenate([beyond, part, beyond]), BEFORE + LENGTH)
            found.append((at + first, hashes[at], around[at]))
    return tuple(map(np.concatenate, zip(*found)))


def _first_of(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each record the smallest document among those with the same key."""
    order = np.lexsort((docs, keys))
    new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    first = np.empty_like(docs)
    first[order] = np.repeat(docs[order][new], np.diff(np.append(new, len(keys))))
    return first


_SENT = "bucket int, settled boolean, doc binary, tag binary, at binary, anchor binary, around binary"
_KINDS = {"doc": "<i8", "tag": "<i8", "at": "<i4", "anchor": "<u8", "around": "<u8"}


def _send_anchors(buckets: int):
    """Packs the anchors of each batch by bucket; what the batch itself settles needs no comparison later."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [anchors(np.frombuffer(t.as_buffer(), np.uint8)) for t in batch.column(2)]
            sizes = [len(p[0]) for p in parts]
            if not sum(sizes):
                continue
            at, anchor, around = map(np.concatenate, zip(*parts))
            doc, tag = (np.repeat(batch.column(k).to_numpy(zero_copy_only=False), sizes) for k in (0, 1))
            settled = _first_of(around, doc) < doc
            bucket = np.where(settled, doc.view(np.uint64), anchor) % np.uint64(buckets)
            place = (bucket * np.uint64(2) + settled).astype(np.int64)
            order = np.argsort(place, kind="stable")
            new = np.flatnonzero(np.append(True, np.diff(place[order]) > 0))
            bounds = np.append(new, len(order)).tolist()
            packed = []
            for values, kind in zip((doc, tag, at, anchor, around), _KINDS.values()):
                values = values[order].astype(kind)
                packed.append(pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()))
            kept = place[order][new]
            yield pa.RecordBatch.from_arrays(
                [pa.array((kept >> 1).astype(np.int32)), pa.array(kept & 1 == 1), *packed], [c.split()[0] for c in _SENT.split(", ")])

    return work


_SPOTS = "doc bigint, tag bigint, at int, anchor bigint, covered boolean"


def _compare_anchors(table: pa.Table) -> pa.Table:
    """Anchors of one bucket: those repeated as a whole, and those to be compared byte by byte."""
    settled = np.repeat(table["settled"].to_numpy(), [len(b.as_buffer()) // 8 for b in table["doc"]])
    doc, tag, at, anchor, around = (
        np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in table[name]]) for name, kind in _KINDS.items())
    covered = settled | (_first_of(around, doc) < doc)
    order = np.argsort(anchor, kind="stable")
    new = np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1]))
    sizes = np.diff(np.append(new, len(order)))
    differ = np.zeros(len(doc), bool)
    several = [np.minimum.reduceat(v[order], new) < np.maximum.reduceat(v[order], new) for v in (doc, around)]
    differ[order] = np.repeat(several[0] & several[1], sizes)
    told = covered | differ
    return pa.table({"doc": doc[told], "tag": tag[told], "at": at[told], "anchor": anchor[told].view(np.int64), "covered": covered[told]})


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    return size - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8


def prefix_intervals(texts: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """Every interval of sorted ``texts`` with a common prefix of its own: first, last and the prefix's length.

    One scan over the lengths that neighbours have in common; the stack holds the intervals still open.
    """
    stack: list[tuple[int, int]] = []
    for k in range(1, len(texts) + 1):
        size = common(texts[k - 1], texts[k]) if k < len(texts) else -1
        first = k - 1
        while stack and stack[-1][1] > size:
            first, depth = stack.pop()
            yield first, k - 1, depth
        if size >= least and (not stack or stack[-1][1] < size):
            stack.append((first, size))


def maximal_repeats(before: list[bytes], after: list[bytes]) -> Iterator[tuple[list[int], int, int]]:
    """Maximal repeats of ``LENGTH`` bytes or more: all occurrences, and the bytes before and after their anchors.

    ``after`` holds the suffixes that start at the anchors, ``before`` the bytes ahead of them, read backwards.
    """
    suffixes = sorted(range(len(after)), key=after.__getitem__)
    for first, last, right in prefix_intervals([after[i] for i in suffixes], ANCHOR):
        by_left = sorted(suffixes[first:last + 1], key=before.__getitem__)
        whole = common(before[by_left[0]], before[by_left[-1]])
        if not whole and right >= LENGTH:
            yield by_left, 0, right
        for a, b, left in prefix_intervals([before[i] for i in by_left], max(1, LENGTH - right)):
            yield by_left[a:b + 1], left, right


_CONTEXTS = "bucket int, doc bigint, tag bigint, at int, before binary, after binary"


def _read_contexts(buckets: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _CONTEXTS.split(", ")]
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                rows: list[tuple] = []
                for doc, tag, text, spots in zip(*(c.slice(k, 500).to_pylist() for c in batch.columns)):
                    rows += [(s["anchor"] % buckets, doc, tag, at := s["at"], text[max(0, at - BEFORE):at][::-1],
                              text[at:at + LENGTH]) for s in spots]
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return work


def _compare_contexts(table: pa.Table) -> pa.Table:
    """How far each occurrence is repeated in a document with a smaller id."""
    docs = table["doc"].to_pylist()
    left, right = [-1] * len(docs), [0] * len(docs)
    for members, before, after in maximal_repeats(table["before"].to_pylist(), table["after"].to_pylist()):
        first = min(docs[i] for i in members)
        for i in members:
            if docs[i] > first:
                left[i], right[i] = max(left[i], before), max(right[i], after)
    start = table["at"].to_numpy() - np.array(left, np.int32)
    end = table["at"].to_numpy() + np.array(right, np.int32)
    return pa.table({"doc": table["doc"], "tag": table["tag"], "start": start, "end": end}).filter(pa.array(np.array(left) >= 0))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc``, ``tag`` and ``spans`` (``start``, ``end`` in bytes, some overlap) of texts with repeated passages.

    ``docs`` has ``doc`` (the id), ``tag`` (a checksum that tells texts with the same id apart) and ``text`` (bytes).
    """
    buckets = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = docs.select("doc", "tag", "text").mapInArrow(_send_anchors(buckets), _SENT)
    spots = stored(sent.groupBy("bucket").applyInArrow(_compare_anchors, _SPOTS), "anchors")

    open_spots = spots.filter("not covered").groupBy("doc", "tag").agg(F.collect_list(F.struct("at", "anchor")).alias("spots"))
    contexts = docs.join(open_spots, ["doc", "tag"]).select("doc", "tag", "text", "spots").mapInArrow(
        _read_contexts(buckets), _CONTEXTS)
    edges = contexts.groupBy("bucket").applyInArrow(_compare_contexts, "doc bigint, tag bigint, start int, end int")
    whole = spots.filter("covered").select("doc", "tag", (F.col("at") - BEFORE).alias("start"), (F.col("at") + LENGTH).alias("end"))
    return stored(whole.unionByName(edges).groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            kept, removed = [], []
            for text, spans in zip(part.column(1), part.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if not spans.is_valid:
                    kept.append(data.tobytes())
                    removed.append([])
                    continue
                start, end = (spans.values.field(n).to_numpy().clip(0, len(data)) for n in (0, 1))
                depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                inside = np.cumsum(depth) > 0
                turns = np.flatnonzero(np.diff(inside, prepend=False)).tolist()
                kept.append(data[~inside[:-1]].tobytes())
                removed.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(kept, pa.binary()), pa.array(removed, spans_type)], ["doc_id", "kept", "removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes) and ``removed`` (``start``, ``end`` of each run) for every row.

    A byte goes if it lies in a run of ``LENGTH`` bytes that also starts in a document with a smaller ``doc_id``; what is
    removed elsewhere makes no difference. A missing text is empty, a missing ``doc_id`` is smaller than any other, and rows
    with the same ``doc_id`` take nothing from each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    lowest = F.lit(-(1 << 63)).cast("bigint")
    rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).select(
        "doc_id", F.coalesce("doc_id", lowest).alias("doc"), F.crc32("text").alias("tag"), "text")
    found = rows.join(repeated_spans(rows), ["doc", "tag"], "left").select("doc_id", "text", "spans")
    return found.mapInArrow(
        _remove, "doc_id bigint, kept binary, removed array<struct<start:int,end:int>>")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, removed bytes and runs, and digest of what remains of every document."""
    found = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, run: total + run["end"] - run["start"])
    return found.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
