"""Near-duplicate documents by min-max hashing of word shingles.

Min-max hashing keeps the smallest and the largest value of each permutation, so it evaluates half as many
hashes as plain MinHash for the same signature. Signatures are cut into bands; documents that agree in a
band are candidates, and a link counts only after the full shingle sets have been compared.

Documents with the same set are one node from the start. In a band's group, members are not compared
in all pairs: some of them are heads, every other member is compared with the heads only, and linked members
become one component. A group is done when all its members are in one component. Heads are the documents that share the most bands with others, which in a group of
edited copies is the original that all of them resemble. So large groups of copies cost one comparison for each member.

Members that stay apart are grouped anew by how they differ from the head that they have met. What two sets differ in
follows from what each differs from the head in: if they are similar, but not both linked with it, these differences overlap, and by how
much at least is known from the sizes. So one of the rarest differences is common to both, which edits made
apart seldom have. Members far from the head are grouped by their own rarest shingles in the same way. Most of these groups
have few possible heads, and all members meet all of them at once. In the others more and more heads are taken, until every pair
in a group is compared or connected, so no link is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.components import connected_components
from funnelspark.llm.shingles import MinMaxHash, band_keys, shingles
from funnelspark.llm.storage import stored

# With 26 bands of 4 values, two sets with similarity 0.8 share no band once in a million cases.
BANDS, ROWS = 26, 4
# Regrouped members meet all possible heads of their group at once if it has no more than these.
FEW_HEADS = 128


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the shingle set and its ``bands`` for every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = MinMaxHash(BANDS * ROWS // 2)
        for batch in batches:
            sets = (shingles(t, words) for t in batch.column(1).to_pylist())
            found = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                      band_keys(*hashing.signature(s), ROWS).view(np.int64) if len(s) else None) for s in sets]
            sizes, digests, bands = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(work, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``digest`` and the whole ``shingles`` of every row, as 64-bit integers in ascending order."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                sets = [shingles(t, words) for t in batch.column(0).slice(k, 1000).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["digest", "shingles"])

    return docs.select(F.col("text").cast("string")).mapInArrow(work, "digest binary, shingles array<bigint>")


def _overlap(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which values of ``x`` are in ``y``; both are sorted, and ``y`` isn't empty."""
    return y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a``, ``b``, and the shingles of both; many pairs may share ``b``, so these meet while their rows are still narrow."""
    with_b = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
    with_a = with_b.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
    return with_a.select("a", "b", "of_a", "of_b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets have 100 * intersection >= ``percent`` * union."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = sorted((s.values.to_numpy().view(np.uint64) for s in (left, right)), key=len)
                same = int(np.count_nonzero(_overlap(x, y)))
                keep.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(pairs, sets).mapInArrow(work, "a bigint, b bigint")


def differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How the set of each node ``a`` differs from that of its head ``b``.

    ``rest`` holds the shingles that only one of them has, or is null if their similarity is below half of ``percent``;
    ``far`` says that it is too low for all that ``a`` may be linked with to have a ``rest``. As similarity changes by
    100 - ``percent`` at most between linked sets, two of them both have a ``rest`` or are both ``far``.
    ``reach`` is set where ``a`` is linked with ``b`` and limits the places that its first common difference can have.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, reach, rest = [], [], []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (s.values.to_numpy().view(np.uint64) for s in (left, right))
                common = _overlap(x, y)
                same = int(np.count_nonzero(common))
                union = len(x) + len(y) - same
                far.append(200 * same < (200 - percent) * union)
                linked = 100 * same >= percent * union
                reach.append((100 + percent) * (union - same) + (100 - percent) * (len(x) - len(y)) if linked else None)
                rest.append(np.concatenate([x[~common], y[~_overlap(y, x)]]).view(np.int64)
                            if 200 * same >= percent * union else None)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(far, pa.bool_()), pa.array(reach, pa.int64()),
                pa.array(rest, pa.list_(pa.int64()))], ["a", "b", "far", "reach", "rest"])

    return _with_sets(pairs, sets).mapInArrow(work, "a bigint, b bigint, far boolean, reach bigint, rest array<bigint>")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if the Jaccard similarity of their sets of ``words``-word shingles is at least ``percent`` / 100.
    ``component_id`` is the smallest ``doc_id`` that links lead to. A text with fewer words is one shingle; a missing text or
    one without words has none, is linked with nothing and is its own component. Rows that share a ``doc_id`` are judged
    by their own texts. ``kept`` says that ``doc_id`` is the ``component_id``.
    """
    signed = stored(signatures(docs, words), "signatures")
    nodes = stored(signed.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")).withColumn(
        "node", F.monotonically_increasing_id()), "nodes")
    banded = nodes.select("node", "size", F.posexplode("bands").alias("band", "key"))
    crowded = stored(banded.groupBy("band", "key").count().filter("count > 1"), "crowded-bands")
    members = stored(banded.join(crowded, ["band", "key"]).withColumn("part", F.col("node")), "band-members")
    candidates = stored(members.groupBy("node").agg(F.sum("count").alias("known_by")).join(
        nodes.select("node", "digest", "first_id"), "node"), "candidates")
    members = stored(members.drop("count").join(candidates.select("node", "known_by"), "node").select(
        "*", F.lit(0).alias("at"), F.lit(0).alias("differing"), F.lit(True).alias("leads")), "band-members")
    sets = _sets_of(docs, candidates, words)

    parts = nodes.select("node", F.col("node").alias("part"))
    for k in count():
        if members.isEmpty():
            break
        if k == 1:
            members = _by_differences(members, heads, sets, percent)
        spread = F.pmod(F.xxhash64(F.lit(k), "node"), F.lit(16 ** max(0, min(k - 1, 15))))
        if k:
            spread = F.when(F.col("leading") <= FEW_HEADS, F.col("node")).otherwise(spread)
        heads = stored(members.filter("leads").groupBy("band", "key", spread.alias("share")).agg(
            F.max(F.struct("known_by", "node", "part", "size", "at", "differing")).alias("head")), "heads")
        ends = F.struct("known_by", "node"), F.struct("head.known_by", "head.node")
        pairs = members.join(heads, ["band", "key"]).filter(
            (F.col("part") != F.col("head.part")) & _may_be_similar(percent)).select(
            F.least(*ends)["node"].alias("a"), F.greatest(*ends)["node"].alias("b")).distinct()
        links = stored(confirmed(pairs, sets, percent), "links")
        if not links.isEmpty():
            if k:  # before, each node is its own part
                links = links.join(parts.withColumnRenamed("node", "a"), "a").withColumnRenamed("part", "x").join(
                    parts.withColumnRenamed("node", "b"), "b").select(F.col("x").alias("a"), F.col("part").alias("b"))
            merged = stored(connected_components(links), "merged")
            merged = merged.withColumnRenamed("node", "part")
            parts, members = (stored(t.join(merged, "part", "left").withColumn("part", F.coalesce("component", "part")).drop(
                "component"), "parts") for t in (parts, members))
        if k:
            members = members.filter(F.col("leading") > FEW_HEADS)  # in the other groups every pair has been compared
            if members.isEmpty():
                break
        members = _in_mixed_groups(stored(members.join(
            heads.select("band", "key", F.col("head.node").alias("node")), ["band", "key", "node"], "left_anti"), "other-members"), percent)

    owned = stored(nodes.select("node", "digest", "first_id").join(parts, "node"), "owned")
    firsts = owned.groupBy("part").agg(F.min("first_id").alias("component"))
    found = owned.join(firsts, "part").select("digest", "component")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return signed.join(found, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _may_be_similar(percent: int) -> Column:
    """Whether sizes, and the places of a common difference in both lists, allow a member and a head to be linked.

    Linked sets differ in at most (100 - percent) / (100 + percent) of their summed sizes. This asks for a number of common
    differences, and all but the first of these must come after it in either list.
    """
    smaller, larger = F.least("size", "head.size"), F.greatest("size", "head.size")
    more = F.col("differing") - F.col("head.differing")
    furthest = F.greatest(2 * F.col("at") - more, 2 * F.col("head.at") + more)
    return (100 * smaller >= percent * larger) & ((100 + percent) * furthest <= (100 - percent) * (smaller + larger))


def _in_mixed_groups(members: DataFrame, percent: int) -> DataFrame:
    """``members``, a stored table, of the groups that hold more than one component and can still have a head.

    Members whose first common difference comes too late for every pair that they can be in are left out. By ``_may_be_similar``
    the ``room`` of a pair, summed over both, isn't negative. A node that leads can meet all others, any other only those that lead.
    ``leading`` tells how many nodes lead in the group.
    """
    room = (100 - percent) * F.col("size") - (100 + percent) * F.col("at")
    mixed = members.groupBy("band", "key").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.max(room).alias("most"),
        F.max(F.when(F.col("leads"), room)).alias("most_of_leads"), F.count_if("leads").alias("leading")).filter(
        "low < high and most_of_leads is not null")
    groups = stored(mixed.select("band", "key", "most", "most_of_leads", "leading"), "open-groups")
    met = F.when(F.col("leads"), F.col("most")).otherwise(F.col("most_of_leads"))
    members = members.drop("leading")
    return stored(members.join(groups, ["band", "key"]).filter(room + met >= 0).select(*members.columns, "leading"), "group-members")


def _by_differences(members: DataFrame, heads: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The nodes of ``members`` in one group for each of the rarest differences from each of their ``heads``.

    ``at`` is the place of the difference among the ``differing`` ones of the node, the rarest first. The first common difference
    of two linked nodes is early in both lists, and earlier in the shorter one: there the node ``leads``, and
    only pairs with such a node need a comparison.
    """
    nodes = members.select("node", "part", "size", "known_by").distinct()
    met = members.join(heads.select("band", "key", F.col("head.node").alias("b")), ["band", "key"])
    found = stored(differences(met.select(F.col("node").alias("a"), "b").distinct(), sets, percent), "differences")
    near = found.filter("rest is not null").select(F.col("a").alias("node"), F.col("b").alias("band"), "reach", "rest")
    far = found.filter("far").select(F.col("a").alias("node")).distinct().join(sets, "node").select(
        "node", F.lit(-1).cast("bigint").alias("band"), F.lit(None).cast("bigint").alias("reach"), F.col("shingles").alias("rest"))
    held = near.unionByName(far).select("node", "band", "reach", F.size("rest").alias("differing"), F.explode("rest").alias("key"))
    shared = stored(held.groupBy("band", "key").count().filter("count > 1"), "shared-differences")
    lists = held.join(shared, ["band", "key"], "left").groupBy("node", "band", "reach", "differing").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(1)).alias("count"), "key"))).alias("all"))
    early = F.floor(F.col("size") * (100 - percent) / percent).cast("int") + 1
    placed = lists.join(nodes, "node").select(
        *nodes.columns, "band", "reach", "differing", F.posexplode(F.slice("all", F.lit(1), early)).alias("at", "one"))
    leads = (2 * percent * F.col("at") <= (100 - percent) * F.col("size")) & (
        F.col("reach").isNull() | (2 * (100 + percent) * F.col("at") <= F.col("reach")))
    return _in_mixed_groups(stored(placed.filter("one.count > 1").select(
        *nodes.columns, "band", "one.key", "at", "differing", leads.alias("leads")), "rare-differences"), percent)


def _sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node`` and ``shingles`` of the ``wanted`` nodes; only their documents' texts are read again."""
    ids = wanted.select(F.col("first_id").alias("_id")).distinct()
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]), "left_semi")
    sets = shingle_sets(texts, words).join(wanted.select("digest", "node"), "digest")
    return stored(sets.groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they are."""
    kept = near_duplicates(docs, words, percent).filter("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]), "left_semi")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document under shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4)
