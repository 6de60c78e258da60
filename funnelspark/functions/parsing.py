"""Column expressions that read the untidy text cells of marketing workbooks.

Every parser is a native Spark expression (string functions, ``try_cast``,
``try_to_date``), so cleaning stays inside whole-stage codegen
and never leaves the JVM. A value that cannot be read becomes NULL; nothing
raises at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's ``str.strip`` knows it (tabs, line breaks, no-break
# and ideographic spaces, ...), derived from the Unicode database. Spark's
# ``trim`` only removes the plain space.
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# A finite decimal number written in full: optional sign, digits with an
# optional fraction (or a bare fraction such as .5), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

_INFINITY = float("inf")

# English month names; the three-letter prefixes and "Sept" are accepted too.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Sum of money amounts, the same in any order; no amounts give 0.

    Amounts are added as decimals. Only where one is too large for a decimal
    (18 digits before the point), all are added as doubles.
    """
    amount = _col(c)
    exact = amount.try_cast("decimal(28,10)")
    fits = F.count(amount) == F.count(exact)
    return F.coalesce(F.when(fits, F.sum(exact).cast("double")).otherwise(F.sum(amount)), F.lit(0.0))


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space, Unicode spaces included (no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_number(c: Column | str) -> Column:
    """Read trimmed text as a finite double, or NULL.

    ``12``, ``-0.5``, ``.5``, ``1e3`` and ``12.0`` are numbers; ``45%``,
    ``1,200``, ``€5``, ``1d``, ``n/a``, empty text, ``inf`` and ``NaN`` are not.
    """
    return _number_from(strip_space(c))


def _number_from(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(_INFINITY)), value)


def parse_points(c: Column | str) -> Column:
    """Percent points written as a plain number, as a fraction: ``2.07`` gives 0.0207."""
    return parse_number(c) / F.lit(100.0)


def parse_count(c: Column | str) -> Column:
    """A number truncated toward zero, as bigint (``12.0`` gives 12, ``1e3`` gives 1000)."""
    return parse_number(c).try_cast("bigint")


def parse_whole(c: Column | str) -> Column:
    """A number that is whole, as bigint; ``12.5`` or junk give NULL."""
    value = parse_number(c)
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def parse_percent(text: Column | str, is_num: Column | str) -> Column:
    """Read a rate cell that was either a number cell or percent text.

    A number cell (``is_num`` true) is read as it is: ``0.0412`` stays 0.0412 and
    ``40.6`` stays 40.6. Text loses every ``%`` and is divided by 100, even
    without a ``%``: ``'4.12%'`` and ``'4.12'`` give 0.0412, ``'0.4'`` gives 0.004.
    """
    text = _col(text)
    return _percent_from(text, _col(is_num), strip_space(text), strip_space(F.regexp_replace(text, "%", "")))


def _percent_from(raw: Column, is_num: Column, trimmed: Column, trimmed_without_percent: Column) -> Column:
    return (
        F.when(raw.isNull(), F.lit(None).cast("double"))
        .when(is_num, _number_from(trimmed))
        .otherwise(_number_from(trimmed_without_percent) / F.lit(100.0))
    )


def parse_money(c: Column | str) -> Column:
    """Keep only ASCII digits, dots and minus signs, then read a number.

    Deliberately lossy, like the spreadsheet exports it reads: ``€2,500`` gives
    2500, ``12.500,00`` gives 12.5, ``15k`` gives 15, ``(500)`` gives 500, while
    ``5000-7000`` and ``TBD`` give NULL.
    """
    return _number_from(_money_text(c))


def _money_text(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9.\-]", "")


def _month_number(name: Column) -> Column:
    """Month number of an English month name, its first three letters, or 'Sept'."""
    numbers = {"sept": 9}
    for number, month in enumerate(MONTH_NAMES, start=1):
        numbers[month] = number
        numbers[month[:3]] = number
    lookup = F.create_map(*[F.lit(x) for item in numbers.items() for x in item])
    return F.try_element_at(lookup, F.lower(name))


def _timestamp(year: Column, month: Column, day: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)


# Shapes of the accepted date forms, with every ASCII digit written as 9 and
# every ASCII letter as a.
_ISO_SHAPES = ("9999-99-99", "9999-99-99 99:99", "9999-99-99 99:99:99")
_SLASHED_SHAPES = ("9/9/9999", "9/99/9999", "99/9/9999", "99/99/9999")
_MONTH_DAY_YEAR_SHAPES = ("aaa 9, 9999", "aaa 99, 9999")
_DAY_MONTH_YEAR_SHAPES = ("9 aaa 9999", "99 aaa 9999")

_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _shape(text: Column) -> Column:
    """The text with digits as 9 and letters as a, by one character translation."""
    return F.translate(text, _DIGITS + _LETTERS, "9" * len(_DIGITS) + "a" * len(_LETTERS))


def _day(text: Column, pattern: str) -> Column:
    """A calendar date read by a fixed pattern, as midnight without zone (NULL if unreal)."""
    return F.try_to_date(text, pattern).cast("timestamp_ntz")


def _date_from(text: Column, shape: Column) -> Column:
    """The date rule on trimmed text whose shape is known.

    The shape picks the one form the text can be in; that form is then read by
    Spark's own parsers, which also reject dates and times that do not exist.
    Calendar dates go through ``date``, so no session time zone is involved.
    """
    return (
        F.when(shape.isin(*_ISO_SHAPES), text.try_cast("timestamp_ntz"))
        .when(shape.isin(*_SLASHED_SHAPES), F.coalesce(_day(text, "M/d/yyyy"), _day(text, "d/M/yyyy")))
        .when(shape.isin(*_MONTH_DAY_YEAR_SHAPES), _day(text, "MMM d, yyyy"))
        .when(shape.isin(*_DAY_MONTH_YEAR_SHAPES), _day(text, "d MMM yyyy"))
    )


def parse_date(c: Column | str) -> Column:
    """Read a date cell as ``timestamp_ntz``, or NULL.

    After trimming, accepted forms are ``yyyy-MM-dd`` optionally followed by a
    space and ``HH:mm`` or ``HH:mm:ss``; ``M/d/yyyy`` (month first), or
    ``d/M/yyyy`` when month first names no real date; ``MMM d, yyyy``; and
    ``d MMM yyyy`` with an English three-letter month in any case. The value
    must name a real date and time.
    """
    text = strip_space(c)
    return _date_from(text, _shape(text))


def parse_month(c: Column | str) -> Column:
    """Read a month label as the first of that month, 00:00, or NULL.

    ``Oct 2025``, ``October 2025``, ``SEPT 2025`` and ``2025-12`` name a month;
    anything the date rule of :func:`parse_date` reads keeps its own day.
    """
    text = strip_space(c)
    return _month_from(text, _shape(text))


def _month_from(text: Column, shape: Column) -> Column:
    named = F.when(
        shape.rlike("^a+ 9999$"),
        _timestamp(F.substring_index(text, " ", -1).try_cast("int"),
                   _month_number(F.substring_index(text, " ", 1)), F.lit(1)),
    )
    numbered = F.when(
        shape == "9999-99",
        _timestamp(F.substring(text, 1, 4).try_cast("int"), F.substring(text, 6, 2).try_cast("int"), F.lit(1)),
    )
    return F.coalesce(named, numbered, _date_from(text, shape))


# -- staged parsing of whole tables ------------------------------------------
#
# A rule written as one expression repeats its inner parts (the trimmed text
# and its shape) in several branches, and Spark evaluates each copy
# inside a conditional branch anew. For table cleaning the parts are computed
# once per cell as helper columns in two projections; Catalyst keeps them as
# separate projections because they are not cheap and are read more than once.

_HELPER = "__cell_{}_{}"


def _helper(part: str, column: str) -> Column:
    return F.col(_HELPER.format(part, column))


def stage_cells(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add the helper columns that :func:`staged` reads.

    ``rules`` maps each raw column to its rule: ``number``, ``points``,
    ``count``, ``percent``, ``money``, ``date`` or ``month``.
    """
    first, second = {}, {}
    for column, rule in rules.items():
        if rule == "money":
            first[_HELPER.format("text", column)] = _money_text(column)
            continue
        first[_HELPER.format("text", column)] = strip_space(column)
        if rule == "percent":
            first[_HELPER.format("plain", column)] = strip_space(F.regexp_replace(F.col(column), "%", ""))
        if rule in ("date", "month"):
            second[_HELPER.format("shape", column)] = _shape(_helper("text", column))
    staged_df = df.withColumns(first)
    return staged_df.withColumns(second) if second else staged_df


def staged(column: str, rule: str, is_num: str | None = None) -> Column:
    """The cleaned value of ``column`` by ``rule``, read from :func:`stage_cells` helpers."""
    text = _helper("text", column)
    if rule in ("number", "money"):
        return _number_from(text)
    if rule == "points":
        return _number_from(text) / F.lit(100.0)
    if rule == "count":
        return _number_from(text).try_cast("bigint")
    if rule == "percent":
        return _percent_from(F.col(column), F.col(is_num), text, _helper("plain", column))
    if rule == "date":
        return _date_from(text, _helper("shape", column))
    if rule == "month":
        return _month_from(text, _helper("shape", column))
    raise ValueError(f"unknown cleaning rule {rule!r}")


def period_start(c: Column | str, period: str) -> Column:
    """Midnight starting the ``week`` (Monday) or ``month`` holding a ``timestamp_ntz``.

    Truncation works on the calendar date, so the session time zone plays no part.
    """
    return F.trunc(_col(c).cast("date"), period).cast("timestamp_ntz")


def timestamp_literal(moment) -> Column:
    """A ``timestamp_ntz`` literal with the same wall-clock time in every session time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def sum0(c: Column | str) -> Column:
    """A sum that skips NULLs and is 0 when nothing is summed."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))
