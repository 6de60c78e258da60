"""Rare spellings and the frequent words that they stand for.

Two words are near if one inserted, deleted or replaced letter turns one into the other. They are found by dynamic programming
over sorted word lists. An edit matrix between a word and a prefix of other words is the same for all words that
share the prefix, and these stand side by side in a sorted list. So each matrix row is computed once for a whole range of the list, from
the row of the prefix that is shorter by one letter. Only the three cells beside the diagonal can hold 0 or 1; when none does, the range is skipped.

One edit leaves the first or the second half of a word as it is. So a word is compared only with words that begin, or end, with
the same half, and these groups go to different tasks. The second half is treated as the first one of the reversed
word. A group that is still large is divided again by the halves of what is not yet fixed, until few letters
are left, so that no task gets an unbounded group and no pair is lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.llm.storage import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
GROUP_WORDS = 10_000  # larger groups are divided
COUNTED_WORDS = 200_000  # different words that a task counts before it passes them on


def count_words(text: str, counts: Counter) -> None:
    """Add the runs of letters in ``text``, with A-Z in lower case, to ``counts``."""
    text, start = text.encode().lower().decode(), 0
    while start < len(text):  # a long text in pieces that end between words
        end = min(start + (1 << 20), len(text))
        rest = LETTERS.match(text, end)
        end = rest.end() if rest else end
        counts.update(LETTERS.findall(text, start, end))
        start = end


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts; repeated rows count each time, missing texts have none."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                count_words(text.as_py() or "", counts)
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    found = docs.select(F.col("text").cast("string")).mapInArrow(work, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def near_in_groups(texts: list[str], first: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words with one edit between them, both ways round, in groups of a sorted list.

    ``first`` marks the first word of each group. The words of a group are different and share the first ``prefix`` letters.
    """
    many = len(texts)
    letters = np.array(texts).view(np.uint32).reshape(many, -1)
    letters = np.pad(letters, ((0, 0), (0, 2)))
    length = np.count_nonzero(letters, axis=1)
    shared = np.append(-1, np.argmax(letters[1:] != letters[:-1], axis=1))  # letters shared with the word before
    shared[first] = -1
    begin = np.flatnonzero(first)
    group = np.cumsum(first) - 1
    group_end = np.append(begin[1:], many)

    # A state is a word, a range of the list with a common prefix, and the matrix row of that prefix.
    word, low, high = (np.empty(0, np.int64) for _ in range(3))
    row = np.empty((3, 0), np.int8)
    left, right = [], []
    for depth in range(int(prefix.min()), int(length.max()) + 1):
        new = np.flatnonzero(prefix == depth)
        word, low, high = np.append(word, new), np.append(low, begin[group[new]]), np.append(high, group_end[group[new]])
        row = np.append(row, np.repeat(np.array([[1], [0], [1]], np.int8), len(new), axis=1), axis=1)

        ends = length[low] == depth  # the first word of a range may be no longer than its prefix
        cell = length[word] - depth + 1
        hit = np.flatnonzero(ends & (cell >= 0) & (cell <= 2))
        hit = hit[row[cell[hit], hit] == 1]
        left.append(word[hit])
        right.append(low[hit])
        low = low + ends
        open_ = low < high
        word, low, high, row = word[open_], low[open_], high[open_], row[:, open_]

        starts = shared <= depth  # ranges that share one letter more
        bounds, number = np.append(np.flatnonzero(starts), many), np.cumsum(starts) - 1
        ranges = number[high - 1] - number[low] + 1
        parent = np.repeat(np.arange(len(word)), ranges)
        inside = number[low][parent] + np.arange(len(parent)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
        word, low, high, (a, b, c) = word[parent], bounds[inside], bounds[inside + 1], row[:, parent]
        letter = letters[low, depth]
        a = np.minimum(a + (letter != letters[word, depth - 1]), b + 1)
        b = np.minimum(np.minimum(b + (letter != letters[word, depth]), c + 1), a + 1)
        c = np.minimum(c + (letter != letters[word, depth + 1]), b + 1)
        row = np.stack([a, b, c]).astype(np.int8)
        near = row.min(axis=0) <= 1
        word, low, high, row = word[near], low[near], high[near], row[:, near]
    return np.concatenate(left), np.concatenate(right)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables that end where a ``key`` ends, of about ``GROUP_WORDS`` rows."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for k in range(0, whole.num_rows, GROUP_WORDS):
            batch = whole.slice(k, GROUP_WORDS)
            keys = batch.column(0)
            if held and held[-1].column(0)[-1] != keys[0]:
                yield pa.Table.from_batches(held)
                held = []
            cut = keys.index(keys[-1]).as_py()  # where the last group begins
            if cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


_KEY = "concat_ws(' ', size, turned, head, tail, left(text, head), right(text, tail))"


def _halves(words: DataFrame) -> DataFrame:
    """Each word of ``words`` beside the groups in which words near to it are found.

    ``size`` is the length of the shorter of two near words, so a word is in groups for its own length and for one less.
    In a group, the first ``head`` and the last ``tail`` letters of ``text`` are fixed.
    """
    sizes = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")).filter("size > 1")
    half = F.expr("size div 2").cast("int")
    sides = F.array(F.struct(F.lit(0).alias("turned"), F.col("word").alias("text"), half.alias("head")),
                    F.struct(F.lit(1).alias("turned"), F.reverse("word").alias("text"), (F.col("size") - half).alias("head")))
    return sizes.select("n", "size", F.inline(sides)).withColumn("tail", F.lit(0))


def _divided(members: DataFrame, group_words: int) -> DataFrame:
    """``members`` with their group's ``key``; groups of more than ``group_words`` are divided while letters are left."""
    while True:
        members = members.withColumn("key", F.expr(_KEY))
        large = stored(members.filter("size - head - tail > 1").groupBy("key").count().filter(
            F.col("count") > group_words).select("key"), "large-groups")
        if large.isEmpty():
            return members
        half = F.expr("(size - head - tail) div 2").cast("int")
        sides = F.array(
            F.struct("turned", "text", (F.col("head") + half).alias("head"), "tail"),
            F.struct((1 - F.col("turned")).alias("turned"), F.reverse("text").alias("text"),
                     (F.col("size") - F.col("head") - half).alias("head"), F.col("head").alias("tail")))
        parts = members.join(large, "key", "left_semi").select("n", "size", F.inline(sides))
        members = stored(members.join(large, "key", "left_anti").drop("key").unionByName(parts), "divided-groups")


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """All pairs of different words that one edit apart: ``word``, ``n``, ``other`` and ``other_n``, both ways round.

    ``words`` has each ``word`` once, with its ``n``.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            key, text, turned, size, head, n = (c.combine_chunks() for c in table.columns)
            texts = text.to_pylist()
            names = key.dictionary_encode().indices.to_numpy()
            a, b = near_in_groups(texts, np.append(True, names[1:] != names[:-1]), head.to_numpy())
            length = np.array([len(t) for t in texts])
            own = np.minimum(length[a], length[b]) == size.to_numpy()[a]  # others are found in the group of their size
            a, b = a[own], b[own]
            back = turned.to_numpy()
            written = pa.array([t[::-1] if r else t for t, r in zip(texts, back)], pa.string())
            yield pa.RecordBatch.from_arrays([written.take(pa.array(a)), n.take(pa.array(a)), written.take(pa.array(b)),
                                              n.take(pa.array(b))], ["word", "n", "other", "other_n"])

    members = _divided(_halves(words), group_words).select("key", "text", "turned", "size", "head", "n")
    found = members.repartition("key").sortWithinPartitions("key", "text").mapInArrow(
        work, "word string, n bigint, other string, other_n bigint")
    return found.repartition("word").distinct()  # words that share both halves but for a letter were found twice


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where the chain of ``form`` from each word ends; each round doubles the steps taken.

    A form is more frequent than its word, so chains are short and have no loops.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_forms(counts: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5,
                   group_words: int = GROUP_WORDS) -> DataFrame:
    """The form that each word of ``counts`` (``word``, ``n``) stands for.

    Words with fewer than ``min_letters`` or ``min_count`` take no part; rows of the same word are added up, a missing word is left out. The
    ``form`` of a word is the near word with the largest n, the first in code-point order of equals, if it is at least
    ``times`` as frequent, and else null. ``root`` is the end of the chain of forms, or the word itself. ``n_near`` counts the near words, and ``form_n``
    is the n of the form. An empty table gives no rows.
    """
    words = stored(counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n")).filter(
        (F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = stored(near_words(words, group_words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.when(-F.col("best.rank") >= times * F.col("n"), F.struct(
            F.col("best.other").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("to")), "near-words")
    roots = _last_forms(near.filter("to is not null").select("word", "to.form"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        "to.form_n")
