"""Splitting texts into byte-level BPE pieces, and remembering what each distinct piece encodes to.

Byte-level BPE first splits a text into pieces (a word with its leading space, a number, a run of
punctuation, white space) and then merges bytes within each piece only. A piece therefore encodes alike
wherever it stands, so each distinct piece needs to be merged only once.
"""

from __future__ import annotations

import functools
import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable

ENTRY_BYTES = 100  # of a dictionary for each entry, besides the entry itself

# White space as Unicode defines it (Python's own \s also holds the control characters 1C to 1F).
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def _ranges(kind: str, last: int = sys.maxunicode) -> str:
    """The code points whose general category starts with ``kind``, as the inside of a character class."""
    spans, first = [], None
    for point in range(last + 2):
        inside = point <= last and unicodedata.category(chr(point)).startswith(kind)
        if inside and first is None:
            first = point
        elif not inside and first is not None:
            spans.append(f"\\U{first:08x}-\\U{point - 1:08x}")
            first = None
    return "".join(spans)


@functools.cache
def _patterns() -> tuple[re.Pattern, re.Pattern, re.Pattern, re.Pattern]:
    """(common split, its limits, full split, unknown code points).

    The common split uses Python's own classes, which are several times faster than spelled-out ones. They
    equal the Unicode classes except for numbers that are not decimal digits and four control characters;
    texts with those, or with anything beyond the basic plane, take the full split.
    """
    common = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
    limits = re.compile(f"[\\x1c-\\x1f{_ranges('Nl', 0xFFFF)}{_ranges('No', 0xFFFF)}{_ranges('Cn', 0xFFFF)}\\U00010000-\\U0010ffff]")
    letter, number = _ranges("L"), _ranges("N")
    full = re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{WHITE_SPACE}{letter}{number}]+"
        f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
    )
    return common, limits, full, re.compile(f"[{_ranges('Cn')}]")


def split_pieces(text: str) -> list[str] | None:
    """The pieces of ``text`` in order; joined they give the text back.

    None if the text holds a code point that this Python's Unicode tables do not know. A tokenizer library
    may have newer tables and call it a letter, so such a text is left to the library itself.
    """
    common, limits, full, unknown = _patterns()
    if not limits.search(text):
        return common.findall(text)
    return None if unknown.search(text) else full.findall(text)


class PieceMemo(dict):
    """What ``compute`` gives for each piece, computed on first use.

    Before the pieces and values in it take more than ``limit`` bytes, it starts again from ``known``. A piece that
    would fill much of it alone is computed each time, so its memory is bounded whatever the texts hold.
    """

    def __init__(self, compute: Callable[[str], object], known: Iterable[tuple[str, object]] = (), limit: int = 96 << 20):
        super().__init__(known)
        self._known, self._compute, self._limit, self._held = dict(self), compute, limit, 0

    def __missing__(self, piece: str):
        value = self._compute(piece)
        size = sys.getsizeof(piece) + sys.getsizeof(value) + ENTRY_BYTES
        if 100 * size > self._limit:
            return value
        if self._held + size > self._limit:
            self.clear()
            self.update(self._known)
            self._held = 0
        self._held += size
        self[piece] = value
        return value


_kept: dict[tuple, PieceMemo] = {}


def kept_memo(build: Callable[..., PieceMemo]) -> Callable[..., PieceMemo]:
    """``build`` with its memo kept by the Python process until any other memo is asked for.

    Spark uses the same Python processes for one stage after another. Only the memo of the present one stays.
    """

    @functools.wraps(build)
    def memo(*args) -> PieceMemo:
        key = (build.__qualname__, build.__module__, *args)
        if key not in _kept:
            _kept.clear()
            _kept[key] = build(*args)
        return _kept[key]

    return memo


@functools.cache
def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file of the ``tokenizers`` library, merging piece by piece."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or parts.get("normalizer"):
            raise ValueError("this needs a byte-level tokenizer without a normalizer or an added leading space")
        self._library = Tokenizer.from_str(definition)
        self._model = self._library.model
        self._space = _byte_letters()[0x20]
        self._added = [t["content"] for t in parts.get("added_tokens") or []]

    def merge(self, piece: str) -> list[int]:
        """The ids of one piece."""
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", self._space)
        else:
            letters = piece.encode().decode("latin-1").translate(_byte_letters())
        return [t.id for t in self._model.tokenize(letters)]

    def pieces(self, text: str) -> list[str] | None:
        """The pieces of a text; None if only the library itself should encode it (see ``split_pieces``; or
        it holds the string of an added token, which the library takes out first)."""
        return None if any(a in text for a in self._added) else split_pieces(text)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text by the library."""
        return self._library.encode(text, add_special_tokens=False).ids

    def whole_tokens(self) -> list[str]:
        """The vocabulary strings that encode to a single token when they stand alone as a piece.

        Proven string by string: merge rules may reach a longer string by another way or not at all, so being
        in the vocabulary is not enough.
        """
        back = {letter: byte for byte, letter in _byte_letters().items()}
        found = []
        for token, number in self._library.get_vocab(with_added_tokens=False).items():
            try:
                piece = bytes(back[c] for c in token).decode()
            except (KeyError, UnicodeDecodeError):
                continue
            if self.merge(piece) == [number]:
                found.append(piece)
        return found


@functools.lru_cache(2)
def load_tokenizer(definition: str) -> ByteLevelTokenizer:
    """The tokenizer of a definition, made once per Python process."""
    return ByteLevelTokenizer(definition)
