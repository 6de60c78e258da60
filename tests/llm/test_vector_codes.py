"""Vector codes against a plain version of Lloyd's algorithm; all vectors are made up."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelspark.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, distances string, numbers string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "c", "d", "n") for r in rows], SCHEMA)


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    cut = [[[math.floor(256 * x) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for c in cut:
                groups[nearest(p, c[p])[1]].append(c[p])
            for k, group in groups.items():
                books[p][k] = [sum(xs) // len(group) for xs in zip(*group)]
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    by_label = Counter()
    for (_, _, label), f in zip(kept, found):
        by_label[label] += sum(d for d, _ in f)
    checksum = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return Counter((i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), by_label[label], checksum)
                   for (i, _, label), f in zip(kept, found))


def vectors(count, size=32, seed=3):
    rng = random.Random(seed)
    rows = [(k * 7 % 997, [float(np.float32(rng.gauss(0, 0.2))) for _ in range(size)], rng.choice([1, 2, None])) for k in range(count)]
    rows += [(5000, None, 1), (5001, [None, *[0.5] * (size - 1)], 1), (5002, [float("nan")] * size, 2),
             (5003, [float("-inf"), *[0.5] * (size - 1)], None), rows[0], rows[0]]
    rows += [(6000 + k, [round(rng.random() * 2) / 256.0 for _ in range(size)], 9) for k in range(60)]  # many ties
    return rows


@pytest.mark.parametrize("count", [0, 9, 400])
def test_codes_match_plain_rounds(spark, tmp_path, count):
    rows = vectors(count) if count else []
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.vector_codes(spark, str(tmp_path))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert Counter(map(tuple, found.collect())) == plain_codes(rows)


def test_partial_comparison_equals_a_full_scan():
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-4, 5, (500, 3)), rng.integers(-4, 5, (20, 3))
    code, distance = np.zeros(500, np.int64), np.zeros(500, np.int64)
    vector_codes.reassign(parts, entries, np.ones(20, bool), code, distance)
    for _ in range(20):
        moved = rng.random(20) < 0.2
        entries[moved] += rng.integers(-1, 2, (moved.sum(), 3))
        vector_codes.reassign(parts, entries, moved, code, distance)
        full = vector_codes.squared_distances(parts, entries)
        assert (code == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_restored_vectors_are_as_far_away_as_stated(spark):
    rows = vectors(300)[:300]
    codes, books = vector_codes.compress(table(spark, rows))
    error = {r.vec_id: sum(r.distances) for r in codes.collect()}
    given = {i: np.floor(np.array(v) * 256) for i, v, _ in rows}
    for r in vector_codes.restored(codes, books).collect():
        assert ((np.array(r.embedding) * 256 - given[r.vec_id]) ** 2).sum() == error[r.vec_id]


def test_vectors_that_cannot_be_cut_are_an_error(spark):
    with pytest.raises(ValueError):
        vector_codes.compress(table(spark, [(1, [0.5] * 17, 1)]))
