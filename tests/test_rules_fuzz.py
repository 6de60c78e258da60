"""The cell rules against a plain-Python statement of the same rules, on random texts."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelspark.functions.parsing import parse_date, parse_money, parse_number

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def number_rule(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t) or not t.isascii():
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def money_rule(text):
    if text is None:
        return None
    return number_rule(re.sub(r"[^0-9.\-]", "", text))


def date_rule(text):
    if text is None:
        return None
    t = text.strip()
    if not t.isascii():
        return None
    forms = []
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        forms = ["%Y-%m-%d"]
    elif re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", t):
        forms = ["%Y-%m-%d %H:%M"]
    elif re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
        forms = ["%Y-%m-%d %H:%M:%S"]
    elif re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
        forms = ["%m/%d/%Y", "%d/%m/%Y"]
    elif re.fullmatch(r"[A-Za-z]{3} \d{1,2}, \d{4}", t):
        forms = ["%b %d, %Y"]
    elif re.fullmatch(r"\d{1,2} [A-Za-z]{3} \d{4}", t):
        forms = ["%d %b %Y"]
    for form in forms:
        try:
            return dt.datetime.strptime(t, form)
        except ValueError:
            continue
    return None


CHARS = "0123456789+-.eE %,€k()/: \t "
number_texts = st.one_of(st.none(), st.text(alphabet=CHARS, max_size=12),
                         st.floats(allow_nan=True, allow_infinity=True).map(repr))
date_texts = st.one_of(
    st.none(),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2040), st.integers(0, 13),
              st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{m}/{d}/{y}", st.integers(1990, 2040), st.integers(0, 32), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{m} {d}, {y}", st.integers(1990, 2040),
              st.sampled_from(["Jan", "feb", "MAR", "Sept", "May", "xyz"]), st.integers(0, 32)),
    st.builds(lambda y, m, d, h, mi: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}", st.integers(1990, 2040),
              st.integers(1, 12), st.integers(1, 28), st.integers(0, 25), st.integers(0, 61)),
    st.text(alphabet="0123456789-/ :,JanFebOct", max_size=14),
)


def _spark_values(spark, texts, rule):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("t"))).collect()]


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(number_texts, min_size=1, max_size=60))
def test_number_and_money_rules(spark, texts):
    assert _spark_values(spark, texts, parse_number) == [number_rule(t) for t in texts]
    assert _spark_values(spark, texts, parse_money) == [money_rule(t) for t in texts]


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=60))
def test_date_rule(spark, texts):
    assert _spark_values(spark, texts, parse_date) == [date_rule(t) for t in texts]
