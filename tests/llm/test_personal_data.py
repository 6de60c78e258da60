"""Personal data found from anchors against plain pattern searches. All persons, numbers and secrets are made up."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from funnelspark.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def searched(text):
    return [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if passes(kind, m[0])]


def base(spans):
    return [s for s in spans if s[0] in PATTERNS]


PIECES = ["@", "+", ".", "-", " ", "1", "4", "0", "255", "256", "a", "é", "b.c", "@x.y", "1.2.3.4", "4111 1111 1111 1111", "(", ")",
          "+1 (555) 010-9999", "4111-1111-1111-1111", "00000000000000000", "://", "token ", "４", "٣", "\n"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_base_kinds_are_those_of_a_pattern_search(text):
    assert base(personal_data.find(text)) == searched(text)


def test_very_long_runs():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "a@" * 100_000, "+1" + " " * 200_000, "token 12" * 50_000):
        assert personal_data.find(text) == []
    assert personal_data.find("1." * 100_000) == [("ip", k, k + 7) for k in range(0, 200_000, 8)]


def test_announced_identifiers_and_addresses_with_names():
    text = ('IBAN: GB82 WEST 1234 5698 7654 32, iban GB82 WEST 1234 5698 7654 33; token = "9f3a77c1b2d4" broken 123456 '
            "see https://ann:pw1@files.example.org/x and https://example.org/a@b, password hunter, account no. 4111111111111111")
    found = [(kind, text[a:b]) for kind, a, b in personal_data.find(text)]
    assert found == [("email", "pw1@files.example.org"), ("card", "4111111111111111"), ("address", "https://ann:pw1@files.example.org"),
                     ("account", "GB82 WEST 1234 5698 7654 32"), ("account", "9f3a77c1b2d4")]
    assert personal_data.replace(text, personal_data.find(text)).count("<") == 4


def test_query_and_masking_over_odd_rows(spark, tmp_path):
    rng = random.Random(2)
    rows = [(k, "".join(rng.choices(PIECES, k=9))) for k in range(60)] + [(3, None), (None, "a@b.de"), (7, ""), (7, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, found string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for i, t in rows:
        spans = searched(t or "")
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        every = ",".join(f"{k}:{a}:{b}" for k, a, b in personal_data.find(t or ""))
        expected.append((i, *(sum(s[0] == kind for s in spans) for kind in PATTERNS), digest, every))
    found = personal_data.personal_data(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    hidden = personal_data.masked(docs)
    assert hidden.columns == docs.columns and hidden.filter("doc_id is null").first().text == "<email>"
    assert hidden.filter("text is null").count() == 1
    assert personal_data.masked(docs.limit(0)).count() == 0
