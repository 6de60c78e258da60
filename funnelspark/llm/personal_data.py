"""Personal data in texts: anchors are found first, and small parsers then read what lies around them.

One Aho-Corasick automaton goes through a text once and reports its anchors: at-signs, plus signs, digits, ``://`` and words
that announce an identifier, such as ``IBAN`` or ``token``. At each anchor the parser of its kind expands to both
sides, finds where the value begins and ends, and checks it. Text without anchors costs one pass and nothing more, and
no parser reads a stretch of text again, so very long texts take time in proportion.

Kinds of spans:

* ``email``, ``ip`` (four numbers up to 255), ``card`` (16 to 19 digits with a right check digit), ``phone`` (with country code);
* ``address``: an address like ``https://name:word@host`` that carries a user's name;
* ``account``: a valid IBAN, or an identifier with at least four digits after a word that announces one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")
BASE_KINDS = KINDS[:4]
# Words that announce an identifier; each is known in lower case, in capitals and with a first capital.
CUES = ("account", "api_key", "apikey", "customer id", "iban", "passport", "passwd", "password", "secret", "social security",
        "ssn", "tax id", "token", "user id")

Span = tuple[str, int, int]
SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AUTHORITY = re.compile(r"[^\s/?#@\"'<>]+@[^\s/?#@\"'<>]+")
_IDENTIFIER = re.compile(r"(?:\s?(?:number|no\.?|id))?[\s:=\"'#]{1,5}([A-Za-z0-9](?:[A-Za-z0-9_/+.-]*[A-Za-z0-9])?)")
_IBAN = re.compile(r"[\s:=\"'#]{1,5}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")


@cache
def anchors():
    """The automaton whose matches are anchors and their kinds."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for anchor in (*"0123456789", "@", "+", "://"):
        automaton.add_word(anchor, anchor[0] if anchor in "@+" else "0" if anchor.isdigit() else ":")
    for cue in CUES:
        for written in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(written, written.lower())
    automaton.make_automaton()
    return automaton


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def has_check_digit(digits: str) -> bool:
    """The Luhn rule: every second digit from the right counts twice, as the sum of its own digits."""
    doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[::-2])) + sum(doubled[int(d)] for d in digits[-2::-2])) % 10 == 0


def is_iban(text: str) -> bool:
    """With the first four characters at the end and letters as numbers from 10, an IBAN leaves 1 when divided by 97."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _account(text: str, end: int, cue: str) -> tuple[int, int] | None:
    """Bounds of the identifier that a cue ending at ``end`` announces."""
    begin = end - len(cue)
    if begin and text[begin - 1].isalpha():
        return None
    if cue == "iban":
        found = _IBAN.match(text, end)
        return found.span(1) if found and is_iban(found[1]) else None
    found = _IDENTIFIER.match(text, end)
    return found.span(1) if found and len(found[1]) >= 6 and sum("0" <= c <= "9" for c in found[1]) >= 4 else None


def find(text: str) -> list[Span]:
    """All spans of ``text`` by kind, then by start; ends are exclusive and count characters.

    Spans of one kind never overlap. Of ``address`` and ``account``, those inside a span of another kind are left out.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_end = ip_end = card_end = account_end = 0
    for at, anchor in anchors().iter(text):
        if anchor == "0":
            if at >= card_end and (match := _DIGITS.match(text, at)):
                card_end = match.end()
                if card_end - at >= 16:
                    digits = _only_digits(match[0])
                    if 16 <= len(digits) <= 19 and has_check_digit(digits):
                        found["card"].append(match.span())
            if at >= ip_end and not (at and "0" <= text[at - 1] <= "9") and (match := _DOTTED.match(text, at)):
                ip_end = match.end()
                if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match[0].split("."))):
                    found["ip"].append(match.span())
        elif anchor == "@":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                email_end = match.end()
                found["email"].append((start, email_end))
        elif anchor == "+":
            if (match := _PHONE.match(text, at)) and 8 <= len(_only_digits(match[0])) <= 15:
                found["phone"].append(match.span())
        elif anchor == ":":
            start = at - 2
            while start > at - 12 and start and text[start - 1].isalpha():
                start -= 1
            if start < at - 2 and (match := _AUTHORITY.match(text, at + 1)):
                found["address"].append((start, match.end()))
        elif at >= account_end and (bounds := _account(text, at + 1, anchor)):
            found["account"].append(bounds)
            account_end = bounds[1]
    if found["address"] or found["account"]:
        sure = sorted(span for kind in BASE_KINDS for span in found[kind])
        furthest = [0, *accumulate((end for _, end in sure), max)]  # no end of the spans so far lies behind this
        for kind in ("address", "account"):
            found[kind] = [(a, b) for a, b in found[kind] if b > furthest[bisect_right(sure, (a, len(text)))]]
    return [(kind, start, end) for kind in KINDS for start, end in found[kind]]


def replace(text: str, spans: list[Span]) -> str:
    """``text`` with ``<kind>`` in place of each span; overlapping spans are replaced as one, by the kind of the first."""
    out, done = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def personal_spans(text: Column) -> Column:
    """The spans of a text column, as an array of kind, start and end; a missing text has none."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find(t or "")] for t in texts.to_pylist()], _ARROW_SPANS)

    return spans(text.cast("string"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind.

    All rows and other columns stay as they are, repeated rows and missing texts included.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([t and replace(t, find(t)) for t in texts.to_pylist()], pa.string())

    return docs.withColumn("text", mask(F.col("text").cast("string")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", personal_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
