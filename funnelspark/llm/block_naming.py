"""Exact duplicates by block naming: every text gets one integer that stands for all of its bytes.

Texts are cut into blocks of fixed size. The distinct blocks are sorted, and their places
become integer names. Then adjacent names are paired, the distinct pairs are named in
the same way, and so on until each text is left with a single name. Equal texts get equal
names because equal blocks do; different texts get different names because a name never stands
for two blocks or two pairs. No text is compared with another, and no group of copies
meets in one task: distinct blocks are found by an aggregation that starts before the shuffle.

To find its name, a block is looked up by a 128-bit digest, which is checked to be
unique among the distinct blocks; blocks that share a digest are looked up by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.storage import stored

BLOCK_BYTES = 8192


def digest_128(block: Column) -> Column:
    return F.struct(F.xxhash64(block).alias("x"), F.xxhash64(F.lit(1), block).alias("y"))


def text_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                    digest: Callable[[Column], Column] = digest_128) -> DataFrame:
    """``row``, ``doc_id``, ``text_sha256`` and ``identity`` of every row of ``docs``.

    Two rows have the same ``identity`` exactly if their texts are the same bytes. A missing text
    is empty. ``row`` is a number of its own for every row, repeated rows included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(text) - 1, F.lit(0)), F.lit(block_bytes))
    cut = docs.select(F.col("doc_id").cast("bigint"), F.sha2(text, 256).alias("text_sha256"), F.transform(
        starts, lambda at: F.substring(text, at + 1, F.lit(block_bytes))).alias("blocks"))
    rows = stored(cut.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_sha256",
                             F.transform("blocks", digest).alias("digests")), "text-rows")

    blocks = cut.select(F.explode("blocks").alias("block")).distinct().sortWithinPartitions("block")
    names = stored(blocks.select(F.monotonically_increasing_id().alias("name"), digest(F.col("block")).alias("digest")),
                   "block-names")
    pieces = rows.select("row", F.posexplode("digests").alias("at", "digest"))
    shared = names.groupBy("digest").count().filter("count > 1").select("digest")
    if shared.isEmpty():
        named = pieces.join(names, "digest").select("row", "at", "name")
    else:
        named = _named_by_bytes(cut, rows, names, shared, digest)
    return rows.select("row", "doc_id", "text_sha256").join(_single_names(stored(named, "named-blocks")), "row")


def _named_by_bytes(cut: DataFrame, rows: DataFrame, names: DataFrame, shared: DataFrame,
                    digest: Callable[[Column], Column]) -> DataFrame:
    """Names of all blocks where digests clash: texts with such a block are looked up by their bytes."""
    pieces = rows.select("row", "doc_id", "text_sha256", F.posexplode("digests").alias("at", "digest"))
    apart = pieces.join(shared, "digest", "left_anti").join(names, "digest").select("row", "at", "name")
    found = cut.select("doc_id", "text_sha256", F.posexplode("blocks").alias("at", "block")).distinct()
    found = found.withColumn("digest", digest(F.col("block"))).join(shared, "digest", "left_semi")
    own = stored(found.select("block").distinct().sortWithinPartitions("block").select(
        (-1 - F.monotonically_increasing_id()).alias("name"), "block"), "clashing-blocks")
    found = found.join(own, "block").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha"), F.col("at").alias("k"), "name")
    together = pieces.join(found, pieces["doc_id"].eqNullSafe(found["id"]) & (pieces["text_sha256"] == found["sha"])
                           & (pieces["at"] == found["k"]))
    return apart.unionByName(together.select("row", "at", "name"))


def _single_names(named: DataFrame) -> DataFrame:
    """Pairs adjacent names again and again until each row has one: ``row`` and ``identity``.

    Rows leave as soon as a single name is left. Names of different levels never
    meet: the level is part of the identity.
    """
    done, level = None, 0
    while True:
        sizes = named.groupBy("row").agg(F.count(F.lit(1)).alias("size"), F.min("name").alias("name"))
        single = sizes.filter("size = 1").select("row", F.struct(F.lit(level).alias("level"), "name").alias("identity"))
        done = single if done is None else done.unionByName(single)
        rest = named.join(sizes.filter("size > 1").select("row"), "row", "left_semi")
        pairs = stored(rest.groupBy("row", F.expr("at div 2").alias("at")).agg(
            F.min(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.min(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right")), "name-pairs")
        if pairs.isEmpty():
            return done
        names = stored(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right").select(
            "left", "right", F.monotonically_increasing_id().alias("name")), "pair-names")
        same = pairs["left"].eqNullSafe(names["left"]) & pairs["right"].eqNullSafe(names["right"])
        named = stored(pairs.join(names, same).select("row", pairs["at"], "name"), "named-pairs")
        level += 1


def exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts that it belongs to.

    ``keep_id`` is the largest ``doc_id`` of the group, ``group_size`` its number of rows, and ``kept`` is
    true for exactly one row, also where rows repeat. A missing ``doc_id`` is smaller than any other.
    """
    rows = stored(text_identities(docs, **options), "identities")
    groups = stored(rows.groupBy("identity").agg(  # read as a table, so that the join can split a large group
        F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size")), "text-groups")
    return rows.join(groups, "identity").select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they are."""
    kept = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    text = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    once = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & (text == kept["_sha"]), "left_semi")
    again = docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("_id"))
    if again.isEmpty():
        return once
    same = once["doc_id"].eqNullSafe(again["_id"])
    return once.join(again, same, "left_anti").unionByName(
        once.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document and whether it is the one that stays."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
