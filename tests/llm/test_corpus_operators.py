"""Each corpus operator against a plain version of itself, on small rows with odd ones among them.

All texts, urls and dialogues are made up for these tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from funnelspark.llm import (
    benchmark_overlap, block_naming, chat_rotation, components, language_id, license_scan, near_duplicates, piece_encoding,
    repeated_passages, token_files, url_filter,
)

SCHEMA = "doc_id bigint, text string, node string, spans string, `_id` string, row string"


def table(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "n", "s", "x", "r") for i, t in rows], SCHEMA)


def words(seed, size):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(90)) for _ in range(size)]


@pytest.fixture(scope="module")
def rows():
    base = words(1, 120)
    edited = [base[:k] + ["changed"] + base[k + 1:] for k in (20, 60, 100)]
    long = " ".join(words(2, 9000))
    texts = [" ".join(base), *map(" ".join, edited), " ".join(base), long, long + " end", None, "", "  \n ", "one", "one",
             "Two WORDS", "two words", "é" * 70, "日本語 " * 30, " ".join(words(3, 40) + base[:30])]
    return [*((k * 7 % 19, t) for k, t in enumerate(texts)), (0, " ".join(base)), (None, "no id"), (3, "another text of 3")]


def collected(df):
    return Counter(tuple(r) for r in df.collect())


def components_of_all_pairs(rows):
    """What near-duplicate detection must return, from a comparison of every pair."""
    def shingles(text):
        w = (text or "").lower().split()
        return frozenset(tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))) if w else frozenset()

    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return Counter((i, len(s), first[g], i == first[g]) for (i, _), s, g in zip(rows, sets, group))


def test_near_duplicates_match_all_pairs(spark, rows):
    assert collected(near_duplicates.near_duplicates(table(spark, rows), words=4)) == components_of_all_pairs(rows)
    kept = near_duplicates.without_near_copies(table(spark, rows), words=4)
    assert kept.columns == table(spark, []).columns and kept.count() < len(rows)


def test_groups_keep_only_members_that_a_head_can_be_linked_with(spark):
    """With 80 percent, the first common difference comes after at most a ninth of both sets together."""
    rows = [  # group, node, size, place of the difference, leads
        (1, 1, 90, 5, True), (1, 2, 90, 15, False), (1, 3, 90, 16, False), (1, 4, 90, 11, True), (1, 5, 90, 15, False),
        (2, 6, 90, 11, True), (2, 7, 90, 9, False), (2, 8, 90, 10, False),
        (3, 9, 90, 1, False), (3, 10, 90, 1, False)]
    members = spark.createDataFrame([(0, *row, row[1]) for row in rows], "band int, key int, node int, size int, at int, leads boolean, part int")
    kept = near_duplicates._in_mixed_groups(members, 80)
    assert sorted(r.node for r in kept.collect()) == [1, 2, 4, 5, 6, 7]


@pytest.fixture
def written(monkeypatch):
    """The names of the tables that a search for near-duplicates stores."""
    names, stored = [], components.stored
    for module in (components, near_duplicates):
        monkeypatch.setattr(module, "stored", lambda df, name: names.append(name) or stored(df, name))
    return names


def test_near_duplicates_link_edited_copies_through_others(spark, written):
    rng, copies = random.Random(5), [words(4, 110)]
    for k in range(240):  # edits of the first text or of an earlier edit; many are just below or above the limit
        text = list(copies[0] if k % 3 else rng.choice(copies))
        for at in rng.sample(range(len(text) - 10), rng.choice([1, 2, 3, 4, 5, 6])):
            text[at:at + 1] = rng.choice([["new%d" % rng.randrange(9999)], ["same"], [], [text[at], "more"]])
        copies.append(text[:rng.choice([len(text), 95])])
    rows = [(k, " ".join(t)) for k, t in enumerate(copies)]
    expected = components_of_all_pairs(rows)
    assert len({component for _, _, component, _ in expected}) > 5
    assert collected(near_duplicates.near_duplicates(table(spark, rows), words=4)) == expected
    assert written.count("heads") == 2  # once regrouped, all members meet all possible heads


def test_stars_are_components_after_one_round(spark, written):
    edges = [(k, 100 * k + leaf) for k in (3, 5, 8) for leaf in range(60)]
    found = {tuple(r) for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(leaf, k) for k, leaf in edges} | {(k, k) for k in (3, 5, 8)}
    assert written.count("edges") == 2


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(1, 1), (7, 8)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in range(7, 60)}, 1: 1}


def test_repeated_passages_match_a_byte_scan(spark, rows):
    low = -(1 << 63)
    data = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in data:
        for k in range(len(t) - 49):
            key = t[k:k + 50]
            first[key] = min(first.get(key, 1 << 63), low if i is None else i)
    expected = Counter()
    for i, t in data:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < (low if i is None else i):
                gone[k:k + 50] = True
        expected[i, bytes(np.frombuffer(t, np.uint8)[~gone]), int(gone.sum())] += 1
    found = repeated_passages.without_repeats(table(spark, rows)).collect()
    assert Counter((r.doc_id, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in found) == expected


def test_maximal_repeats_name_all_occurrences():
    left, right = b"x" * 30, b"y" * 50
    before, after = [left, left, left[:29] + b"a", b"b"], [right, right, right, right[:40]]
    found = {(tuple(sorted(m)), a, b) for m, a, b in repeated_passages.maximal_repeats(before, after)}
    assert ((0, 1), 30, 50) in found and ((0, 1, 2), 29, 50) in found and all(3 not in m for m, _, _ in found)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng, rows = random.Random(5), []
    parts = {"xx": ["ka", "mo", "tu", "ri"], "yy": ["sch", "ung", "ein", "ver"], "zz": ["éa", "ñu", "ció", "los"]}
    for k in range(300):
        lang = rng.choice(sorted(parts))
        text = " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60)))
        rows.append((k, text, lang if k % 11 else None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 200"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 %%% 34")], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify(docs.filter("doc_id >= 200").select("doc_id", "text").unionByName(odd), model).collect()}
    truth = {k: lang for k, _, lang in rows if k >= 200 and lang}
    assert sum(found[k].lang_pred == lang for k, lang in truth.items()) >= 0.95 * len(truth)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {found[k].lang_pred for k in (900, 901, 902)} == {"und"}
    nothing = language_id.train(docs.filter("false"))
    assert nothing.predict("some text") == ("und", 0.0)
    assert language_id.in_a_language(docs.unionByName(odd, allowMissingColumns=True)).count() == 300
    assert language_id.in_a_language(docs, least=1.01).count() == 0


def test_languages_of_any_size_are_sampled(spark):
    rows = [(place, count) for count in (10, 1 << 23, (1 << 23) + 1, 1 << 40) for place in (0, (1 << 40) - 1)]
    drawn = spark.createDataFrame(rows, "place long, count long").filter(language_id.drawn(1000)).collect()
    assert {tuple(r) for r in drawn} == {r for r in rows if r[0] == 0 or r[1] == 10}


def test_token_files_give_back_the_ids_of_the_library(spark, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, start, expected = Tokenizer.from_file(file), 0, Counter()
    rows = [*rows, (50, "one <|endoftext|> two")]
    manifest = token_files.write_token_files(table(spark, rows), file)
    found = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    for r in found:
        assert r.start == start
        start += r.n_tokens
    for i, t in rows:
        expected[i, tuple(library.encode(t or "", add_special_tokens=False).ids) + (0,)] += 1
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found) or found[0].doc_id is None


def test_words_are_split_as_the_library_does():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = token_files.WordEncoder(file), Tokenizer.from_file(file)
    rng = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "日本", "\0", "'s", "<|endoftext|>", "12", "\xa0", "...", "\r\n", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 10))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_pieces_match_the_library(spark, rows):
    encoder = piece_encoding.encoder(piece_encoding.default_model())
    found = piece_encoding.encode_and_decode(table(spark, rows), piece_encoding.default_model())
    expected = Counter()
    for i, t in rows:
        ids = encoder.library.encode(t or "")
        expected[i, tuple(ids), encoder.library.decode(ids)] += 1
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found.collect()) == expected
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "é", "▁", "日本", "😀", "\0", "<0x41>", "<s>", "ing", "ﬁ", "hello", "123", "ß"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == encoder.library.encode(text), text


def test_benchmark_items_match_exact_containment(spark, rows):
    items = [(1, " ".join(words(1, 120)[10:40])), (2, " ".join(words(2, 9000)[5000:5020])), (3, " ".join(words(9, 30))), (4, None), (5, "")]
    items.append((6, " ".join(words(1, 120)[50:62] + ["other"] * 20)))

    def shingles(text):
        w = (text or "").lower().split()
        return frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()

    expected = Counter((i, k) for i, t in rows for k, item in items
                       if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item)))
    listed = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlap.find_items(table(spark, rows), listed)
    assert Counter((r.doc_id, r.item_id) for r in found.collect()) == expected and expected
    hit = {i for i, _ in expected}
    left = benchmark_overlap.without_items(table(spark, rows), listed)
    assert Counter(r.doc_id for r in left.collect()) == Counter(i for i, _ in rows if i not in hit)


def test_items_of_one_or_two_shingles_are_found_everywhere():
    text = words(6, 12000)
    items = [(k, " ".join(text[k:k + 5 + k % 2])) for k in range(0, 11990, 3)]
    found = benchmark_overlap.ItemIndex(items, 5).contained(" ".join(text), 0.8)
    assert sorted(f[0] for f in found) == [k for k, _ in items]


@pytest.mark.parametrize("digest", [block_naming.digest_128, lambda block: F.octet_length(block)])
def test_exact_copies_even_if_digests_clash(spark, rows, digest):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    found = block_naming.exact_duplicates(table(spark, rows), block_bytes=64, digest=digest).collect()
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(
        (i, largest[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert sum(r.kept for r in found) == len(groups)


def test_one_row_of_each_text_stays(spark, rows):
    left = block_naming.without_copies(table(spark, rows))
    assert sorted((r.text or "") for r in left.collect()) == sorted({t or "" for _, t in rows})


def test_url_rules_and_exact_membership(spark):
    urls = ["http://a.example.org/es/1?x", "https://EXAMPLE.org/en/12", "http://b.org/", "http://b.org", "ftp://x.com/fr/a#b", "no url",
            None, "http://bad.host/", "http://notbad.host/p"] + [f"http://h{k}.net/q" for k in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = ["bad.host", "b.org", "elsewhere.net"] + [f"h{k}.net" for k in range(0, 400, 9)]
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_pages(
        pages, spark.createDataFrame([(h,) for h in listed], "host string")).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("b.org", "/", "org/", "allow") and found[3] == ("b.org", "", None, "block")
    assert found[4] == ("x.com", "/fr/a", "com/fr/", "allow") and found[5] == found[6] == ("", "", None, "allow")
    assert found[7][3] == "block" and found[8][3] == "allow"
    assert all((found[9 + k][3] == "block") == (k % 9 == 0) for k in range(400))
    assert url_filter.judge_pages(pages.limit(0), pages.select(F.col("url").alias("host"))).count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Yes"), (1, 3, "ann", None), (1, 3, "ann", None),
             (2, None, None, "alone"), (None, 1, "ann", "lost"), (3, 0, "system", "nobody"), (1, 700, "cy", "late")]
    found = {(r.conv_id, r.perspective, r.part): r for r in chat_rotation.rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, p, k) for p in ("ann", "bob", "cy") for k in (0, 2)} | {(2, "unknown", 0)}
    ann = found[1, "ann", 0]
    assert [ann.text[m.start:m.end] for m in ann.masks] == ["Hi < |im_end| ><|im_end|>", "<|im_end|>"]
    assert ann.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi")
    opening = "<|im_start|>system\nBe kind.<|im_end|>\n"
    assert found[1, "ann", 2].text == opening + "<|im_start|>user name=cy\nlate<|im_end|>\n" and found[1, "ann", 2].masks == []
    assert [found[1, "cy", 2].text[m.start:m.end] for m in found[1, "cy", 2].masks] == ["late<|im_end|>"]
    assert "<|im_start|>user name=ann\n" in found[1, "bob", 0].text and found[1, "cy", 0].masks == []


def test_licences_come_from_notices_and_nearest_directories(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "plain text\nmore"), ("a/b/c/LICENSE", "Licensed under CC BY-NC 4.0."),
             ("a/b/c/d/y.txt", ""), ("a/b/c/z.txt", "word\nReleased under the MIT License.\nword"), ("e/f.txt", None), (None, "Released under the MIT License.")]
    found = {r.path: (r.license, r.inherited, r.license_dir) for r in license_scan.scan_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", False, None), "a/b/x.txt": ("MIT", True, "a"), "a/b/c/LICENSE": ("CC-BY-NC-4.0", False, None),
                     "a/b/c/d/y.txt": ("CC-BY-NC-4.0", True, "a/b/c"), "a/b/c/z.txt": ("MIT", False, None),
                     "e/f.txt": (None, False, None), None: (None, False, None)}


def test_licence_file_names_and_identifiers(spark):
    notice = "Released under the MIT License."
    files = [("rust/LICENSE-MIT", notice), ("rust/src/a.rs", "fn a() {}"), ("v/license-apache-2.0.txt", notice), ("v/b", "b"),
             ("w/license-check.js", notice), ("w/c", "c"), ("x/prose", "Write SPDX-License-Identifier: GPL-3.0 into each file."),
             ("x/own", "a title\n  SPDX-License-Identifier: ISC \nmore"), ("x/end.c", "/* A tool. SPDX-License-Identifier: Zlib */\nint a;"),
             ("x/page", "<!-- SPDX-License-Identifier: CC0-1.0 -->\r\n<p>")]
    found = {r.path: r.license for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"rust/LICENSE-MIT": "MIT", "rust/src/a.rs": "MIT", "v/license-apache-2.0.txt": "MIT", "v/b": "MIT",
                     "w/license-check.js": "MIT", "w/c": None, "x/prose": None, "x/own": "ISC", "x/end.c": "Zlib", "x/page": "CC0-1.0"}


def test_licence_texts_and_wrapped_headers_are_known(spark):
    texts = license_scan.full_texts()
    files = [(f"{name}/LICENSE", "Copyright 2020 Some One\n" + text) for name, (text,) in texts.items()]
    files += [("MIT/src/a.c", "int a;"), ("x/b.c", "// SPDX-License-Identifier: MIT OR Apache-2.0\nint b;"), ("x/LICENSE", "the words of the day\n" * 9)]
    gnu = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY.
import os
"""
    files += [("x/gpl3.py", "# Some tool\r\n#\r\n" + gnu.format(":", "", ",", 3).replace("\n", "\r\n")), ("x/gpl2.py", gnu.format(";", "", ";", 2)),
              ("x/lgpl.py", gnu.format(":", "Lesser ", ",", 3)), ("x/mpl.js", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
let a"""), ("x/bsd.c", "/*\n" + texts["BSD-2-Clause"][0] + "*/\nint c;"), ("x/none.py", "import os")]
    files += [(f"prose/{k}", "the words of this day are for you and it is a file") for k in range(60)]
    found = {r.path: r.license for r in license_scan.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {name: found[f"{name}/LICENSE"] for name in texts} == {name: name for name in texts}
    assert {p: x for p, x in found.items() if p.startswith(("x/", "MIT/src"))} == {
        "MIT/src/a.c": "MIT", "x/b.c": "MIT OR Apache-2.0", "x/LICENSE": None, "x/gpl3.py": "GPL-3.0", "x/gpl2.py": "GPL-2.0",
        "x/lgpl.py": "LGPL-3.0", "x/mpl.js": "MPL-2.0", "x/bsd.c": "BSD-2-Clause", "x/none.py": None}


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicates.near_duplicates(none), repeated_passages.without_repeats(none), block_naming.exact_duplicates(none),
                  token_files.read_token_files(token_files.write_token_files(none, file)), benchmark_overlap.find_items(none, items),
                  piece_encoding.encode_and_decode(none, piece_encoding.default_model())):
        assert found.count() == 0
