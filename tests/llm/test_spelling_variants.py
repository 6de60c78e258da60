"""Spelling variants against a comparison of every pair of words; all words are made up."""

import random
from collections import Counter

import pytest

from funnelspark.llm import spelling_variants


def is_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_forms(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if is_near(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


def made_up_words(count, alphabet, seed=1):
    rng, words = random.Random(seed), set()
    while len(words) < count:
        word = "".join(rng.choices(alphabet, k=rng.randrange(5, 11)))
        for _ in range(rng.randrange(5)):
            words.add(word)
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(alphabet) + word[at:],
                               word[:at] + rng.choice(alphabet) + word[at + 1:]])
    return {w: rng.choice([1, 4, 5, 6, 25, 30, 125, 700, 4000]) for w in sorted(words)}


@pytest.mark.parametrize("group_words", [10_000, 12])
def test_forms_match_a_comparison_of_all_pairs(spark, group_words):
    counts = made_up_words(700, "abcé") | {"a" * 300: 9, "a" * 301: 90, "b" + "a" * 300: 5}
    rows = [(w, n, "x") for w, n in counts.items()] + [("aaaaaa", 2, "x"), ("aaaaaa", 3, "x"), (None, 50, "x")]
    counts["aaaaaa"] = counts.get("aaaaaa", 0) + 5
    found = spelling_variants.spelling_forms(spark.createDataFrame(rows, "word string, n bigint, root string"), group_words=group_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_forms(counts)


def test_words_are_counted_over_all_texts(spark):
    long = "word, Été! " * 200_000
    texts = ["Ab ab ÉÀ éà", None, "", "a1b", "×÷ ß", long, "Ab ab ÉÀ éà"]
    found = spelling_variants.word_counts(spark.createDataFrame([(t, "x") for t in texts], "text string, word string"))
    assert {r.word: r.n for r in found.collect()} == Counter(
        {"ab": 4, "ÉÀ": 2, "éà": 2, "a": 1, "b": 1, "×÷": 1, "ß": 1, "word": 200_000, "Été": 200_000})


def test_no_words(spark):
    assert spelling_variants.spelling_forms(spark.createDataFrame([], "word string, n bigint")).count() == 0
