"""Column expressions that the corpus rules share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP_CHARACTERS = " \t\n\x0b\f\r"
WORD_GAPS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """The words of a text as an array: runs of anything but space, tab and line ends."""
    return F.filter(F.split(text, WORD_GAPS), lambda w: w != "")


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")
