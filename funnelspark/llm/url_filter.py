"""URL filtering: explicit rules first, then exact membership in a list of hosts.

The list is held as a cascade of Bloom filters. The first filter encodes the listed hosts.
Some unlisted hosts of the corpus pass it by chance; the second filter encodes exactly
those, the third the listed hosts that pass the second, and so on until none is left.
Since the cascade is built over every host that the corpus has, it answers for each of them without
error. It takes a few bits for each listed host (about the logarithm of the share of listed
hosts), so it is read as a value inside the scan: pages are neither joined nor shuffled.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.llm.storage import stored

# Host and path prefix, and what happens to a page that fits; the longest rule that fits decides.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# A host is listed if one of these words stands alone between dots and hyphens in its name.
LISTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, in ASCII lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as ``size``, ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fitting = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(prefix), F.struct(
        F.lit(len(name + prefix)).alias("size"), F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
        for name, prefix, verdict in rules]
    return F.array_max(F.array(*fitting))


@dataclass
class Level:
    """One Bloom filter: a table with a single array of 64-bit words."""

    words: DataFrame
    bits: int
    hashes: int
    seed: int

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.seed), F.lit(k), key), F.lit(self.bits)) for k in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        found = F.lit(True)
        for place in self._places(key):
            word = F.element_at(self.words.scalar(), (F.floor(place / 64) + 1).cast("int"))
            found &= F.getbit(word, (place % 64).cast("int")) == 1
        return found

    @classmethod
    def over(cls, keys: DataFrame, size: int, error: float, seed: int) -> Level:
        """Encode ``size`` ``keys`` so that others pass with the probability ``error``."""
        hashes = max(1, round(-math.log2(error)))
        level = cls(keys, 64 * math.ceil(max(1, size) * hashes / math.log(2) / 64), hashes, seed)
        places = keys.select(F.explode(F.array(*level._places(F.col("key")))).alias("place")).select(
            F.floor(F.col("place") / 64).alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bits"))
        every = keys.sparkSession.range(level.bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
        words = every.unionByName(places).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        level.words = stored(words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")), "bloom-level")
        return level


def cascade(universe: DataFrame, listed: DataFrame) -> list[Level]:
    """Filters that tell the ``listed`` keys from all others of ``universe`` (both: ``key``, not null)."""
    universe = stored(universe.select("key").distinct(), "keys")
    listed = stored(universe.join(listed.select("key").distinct(), "key", "left_semi"), "listed-keys")
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    size, total, levels = inside.count(), universe.count(), []
    while size:
        error = 0.5 if levels else min(0.5, size / total)
        levels.append(Level.over(inside, size, error, seed=len(levels)))
        inside, outside = stored(outside.filter(levels[-1].passes(F.col("key"))), "passing-keys"), inside
        size = inside.count()
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Exact for every key of the universe that the cascade was built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for k, level in reversed(list(enumerate(levels))):
        answer = F.when(level.passes(key), answer).otherwise(F.lit(k % 2 == 1))
    return answer


def judge_pages(pages: DataFrame, listed: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Each page's ``host``, ``path``, ``rule`` and ``verdict``.

    Pages that no rule fits are blocked if their host is ``listed`` (a table with the
    column ``host``), else allowed. A missing url, or one without ``://``, has an
    empty host and path. Rows map one to one.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    levels = cascade(parts.select(F.col("host").alias("key")), listed.select(F.col("host").alias("key")).filter("key is not null"))
    judged = parts.withColumn("fits", longest_rule(F.col("host"), F.col("path"), rules))
    by_list = F.when(is_listed(F.col("host"), levels), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                         F.coalesce(F.col("fits.verdict"), by_list).alias("verdict"))


def listed_hosts(pages: DataFrame, words: tuple[str, ...] = LISTED_WORDS) -> DataFrame:
    """Hosts of ``pages`` whose name has one of ``words`` between dots and hyphens."""
    hosts = pages.select(host_of(F.col("url")).alias("host")).distinct()
    return hosts.filter(F.col("host").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_pages(pages, listed_hosts(pages))
