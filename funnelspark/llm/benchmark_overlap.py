"""Benchmark items inside training documents, by MinHash containment search.

A short item has next to no Jaccard similarity with a long document that contains it. So the items are
partitioned by the size of their shingle sets, and for each partition a document is read as overlapping windows of twice
that size: an item that it contains then makes up a good part of one window, and some of the smallest and
largest hashes of the two agree. Items of one or two shingles are looked up as they are. Such candidates are verified: the share of the item's
shingles that the whole document holds decides.

The items are the stated set that is searched for. They travel to the tasks in blocks of bounded size; documents
are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.shingles import MinMaxHash, mix, shingle_sequence, shingles

BLOCK_BYTES = 16 << 20  # text of the items that are searched for at once
FEW_SHINGLES = 2  # a window has too many others beside them
PERMUTATIONS = 32  # with both ends, an item with four fifths in a document is missed once in a million cases


class ItemIndex:
    """The signatures of some items by the size of their sets, and the sets themselves."""

    def __init__(self, items: list[tuple[int, str]], words: int):
        self.words, self.ids, self.sets = words, [], []
        self.hashing = MinMaxHash(PERMUTATIONS, seed=5)
        by_size: dict[int, list[int]] = defaultdict(list)
        few: list[int] = []
        for item_id, text in items:
            found = shingles(text, words)
            if len(found):
                group = few if len(found) <= FEW_SHINGLES else by_size[max(8, 1 << (len(found) - 1).bit_length())]
                group.append(len(self.ids))
                self.ids.append(item_id)
                self.sets.append(found)
        self.partitions = []
        for size, members in sorted(by_size.items()):
            keys = np.concatenate([self._keys(*self.hashing.signature(self.sets[i])) for i in members])
            self.partitions.append((size, self._lookup(keys, np.repeat(members, 2 * PERMUTATIONS))))
        self.few = self._lookup(np.concatenate([self.sets[i] for i in few]), np.repeat(few, [len(self.sets[i]) for i in few])) if few else None

    @staticmethod
    def _lookup(keys: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        likely = np.zeros(1 << 20, bool)
        likely[keys >> np.uint64(44)] = True
        return keys[order], members[order], likely

    @staticmethod
    def _members(lookup: tuple[np.ndarray, np.ndarray, np.ndarray], seen: np.ndarray) -> Iterator[int]:
        """The items that have one of the ``seen`` keys."""
        keys, members, likely = lookup
        seen = seen[likely[seen >> np.uint64(44)]]
        low, high = np.searchsorted(keys, seen, "left"), np.searchsorted(keys, seen, "right")
        for a, b in zip(low[low < high].tolist(), high[low < high].tolist()):
            yield from members[a:b].tolist()

    @staticmethod
    def _keys(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """A value counts only under its own permutation and end."""
        values = np.concatenate([least, most])
        own = np.arange(1, len(values) + 1, dtype=np.uint64)
        return mix(values + (own if values.ndim == 1 else own[:, None]))

    def candidates(self, sequence: np.ndarray) -> set[int]:
        """Items with a hash in common with a window of the document's shingles, or with few shingles and one of them in it."""
        found: set[int] = set(self._members(self.few, sequence)) if self.few else set()
        if not self.partitions:
            return found
        longest = max(p[0] for p in self.partitions)
        step = max(8192, 2 * longest)
        for begin in range(0, len(sequence), step):  # windows may reach into the next slice
            part = sequence[begin:begin + step + longest]
            turned = part * self.hashing.factors
            for size, lookup in self.partitions:
                starts = np.arange(0, len(part), size)
                least = np.minimum.reduceat(turned, starts, axis=1)
                most = np.maximum.reduceat(turned, starts, axis=1)
                if len(starts) > 1:
                    least, most = np.minimum(least[:, :-1], least[:, 1:]), np.maximum(most[:, :-1], most[:, 1:])
                found.update(self._members(lookup, self._keys(least, most).ravel()))
        return found

    def contained(self, text: str | None, share: float) -> list[tuple[int, int, int]]:
        """``item_id``, shared and own shingles of every item of which the text holds at least ``share``."""
        sequence = shingle_sequence(text, self.words)
        likely = sorted(self.candidates(sequence))
        if not likely:
            return []
        held = np.unique(sequence)
        found = ((self.ids[i], int(np.isin(self.sets[i], held, assume_unique=True).sum()), len(self.sets[i])) for i in likely)
        return [f for f in found if f[1] >= share * f[2] - 1e-9]


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``containment`` and ``n_shingles`` (of the item) of every hit.

    ``items`` has ``item_id`` and ``text``. A document is hit by an item if it holds at least ``share`` of the item's distinct
    ``words``-word shingles. An item with fewer words is one shingle, which only the same few words match; an item or a document
    without text matches nothing. Repeated rows give repeated hits.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    listed = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).filter("text is not null")
    size = listed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES

    def hits(block: int) -> DataFrame:
        inside = listed.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in inside], words))

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc_id, item_id, same / own, own) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                         for item_id, same, own in index.value.contained(text, share)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "containment", "n_shingles"), f)) for f in found],
                    pa.schema({"doc_id": pa.int64(), "item_id": pa.int64(), "containment": pa.float64(), "n_shingles": pa.int64()}))

        return rows.mapInArrow(work, "doc_id bigint, item_id bigint, containment double, n_shingles bigint")

    return reduce(DataFrame.unionByName, map(hits, range(blocks)))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold an item, all columns as they are."""
    hit = find_items(docs, items).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_id"]), "left_anti")


def contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_items(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
