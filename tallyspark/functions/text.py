"""Text decoding and list handling as column expressions.

Landed data keeps its source encoding: CSV quotes around single values, ``NA`` for missing numbers,
comma-joined lists, and dates as ``Month d, yyyy`` text. These helpers turn that into typed values
without Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_ws: space, tab, newline, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# Format of the catalog's added date, for example "September 24, 2021".
ADDED_DATE_FORMAT = "MMMM d, yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove white space at both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def single_spaces(c: Column | str) -> Column:
    """Text without white space at its ends and with one space for each inner run of it."""
    return F.regexp_replace(trim_ws(c), "[ \\t\\n\\r\\f\\x0b]+", " ")


def fold(c: Column | str) -> Column:
    """Text for comparing without regard to case and white space."""
    return F.lower(single_spaces(c))


def unquote(c: Column | str) -> Column:
    """Remove one pair of surrounding double quotes, as left by a CSV export (``"F"`` becomes ``F``)."""
    c = _col(c)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def digits_to_int(c: Column | str) -> Column:
    """All-digit text as an integer; ``NA``, empty, signed or other text gives null."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def integer_or_null(c: Column | str, to: str = "bigint") -> Column:
    """Optionally signed integer text as ``to``; anything else, including overflow, gives null."""
    c = _col(c)
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast(to))


def decimal_or_null(c: Column | str) -> Column:
    """Plain decimal text (``181``, ``74.5``) as a double; ``NA`` and other text gives null."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), c.try_cast("double"))


def split_list(c: Column | str) -> Column:
    """Comma-joined text to an array: pieces trimmed, empty pieces dropped, order and repeats kept.

    Empty text gives ``[]`` and null stays null.
    """
    return F.filter(F.transform(F.split(_col(c), ","), trim_ws), lambda x: x != "")


def split_date(c: Column | str) -> Column:
    """``Month d, yyyy`` text to ``[month and day, year]``, split at the last comma, both parts trimmed.

    Empty text gives ``[]``, null stays null, and text without a comma gives a one-element array.
    """
    t = trim_ws(c)
    before = trim_ws(F.regexp_extract(t, r"(?s)^(.*),", 1))
    after = trim_ws(F.regexp_extract(t, r"(?s),([^,]*)$", 1))
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == "", F.array().cast("array<string>"))
        .when(t.contains(","), F.array(before, after))
        .otherwise(F.array(t))
    )


def added_on(c: Column | str) -> Column:
    """The trimmed added-date text read as an English ``Month d, yyyy`` date, else null."""
    return F.try_to_date(trim_ws(c), ADDED_DATE_FORMAT)


def collapse_singletons(arr: Column | str) -> Column:
    """Array to the mixed text form of exported documents.

    ``[]`` gives an empty string, a one-element array its element, longer arrays their compact JSON
    text; null stays null.
    """
    arr = _col(arr)
    return (
        F.when(arr.isNull(), F.lit(None).cast("string"))
        .when(F.size(arr) == 0, F.lit(""))
        .when(F.size(arr) == 1, F.get(arr, 0))
        .otherwise(F.to_json(arr))
    )


def coerce_to_array(v: Column) -> Column:
    """A variant value that is an array or a plain string, as an array of strings.

    An array keeps its elements in order; a non-empty scalar becomes a one-element array; an empty string
    gives ``[]``; JSON null or a missing field gives null.
    """
    as_array = F.try_variant_get(v, "$", "array<string>")
    as_text = F.try_variant_get(v, "$", "string")
    return (
        F.when(as_array.isNotNull(), as_array)
        .when(as_text == "", F.array().cast("array<string>"))
        .when(as_text.isNotNull(), F.array(as_text))
    )


def whole_word_match(text: Column | str, word: str) -> Column:
    """True when ``word`` occurs in ``text`` as a whole word, ignoring case.

    A whole word is bounded by the ends of the text or by characters that are neither letters nor digits.
    """
    if "\\E" in word:
        raise ValueError("search word may not contain \\E")
    pattern = r"(^|[^\p{L}\p{N}])\Q" + word.lower() + r"\E($|[^\p{L}\p{N}])"
    return F.lower(_col(text)).rlike(pattern)
