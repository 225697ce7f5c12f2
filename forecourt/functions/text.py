"""String trimming, normalization and collation helpers."""

from __future__ import annotations

import functools
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    char_length,
    collate,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)

# Characters with the Unicode White_Space property, and the equivalent Java regex class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"

# All precomposed accented letters are below this code point.
_END_OF_ACCENTED_LETTERS = 0x3100
# Combining marks treated as accents: the general blocks, Hebrew and Arabic points, and kana
# voicing marks. Other marks, such as Indic vowel signs, are kept because they distinguish words.
_ACCENT = (
    r"[\u0300-\u0362\u1ab0-\u1abe\u1dc0-\u1dc9\u20d0-\u20f0\ufe20-\ufe2f"
    r"\u0591-\u05bd\u05bf\u05c1\u05c2\u064b-\u0652\u3099\u309a]"
)
# Letters that Unicode collation equates with base letters despite having no decomposition.
_STROKED_LETTERS = {"ð": "d", "ø": "o", "đ": "d", "ħ": "h", "ŀ": "l", "ł": "l"}
_LIGATURES = {"ß": "ss", "æ": "ae", "ĳ": "ij", "œ": "oe"}


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lowercase `text`, preserving accents."""
    return lower(trimmed(text))


def folded(text: Column | str) -> Column:
    """Return a case- and accent-insensitive comparison key.

    For European Latin alphabets, equality matches that of `alphabetical`.
    Unlike a collated string, the key compares as raw bytes, so it can be hash-aggregated, stored
    and used as a streaming state key.
    """
    lowercased = lower(text)
    unaccented = regexp_replace(translate(lowercased, *_accent_table()), _ACCENT, "")
    for ligature, letters in _LIGATURES.items():
        unaccented = replace(unaccented, lit(ligature), lit(letters))
    is_ascii = octet_length(text) == char_length(text)
    return when(is_ascii, lowercased).otherwise(unaccented)


def alphabetical(text: Column | str) -> Column:
    """Return a sort key using case- and accent-insensitive Unicode collation."""
    return collate(text, "UNICODE_CI_AI")


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def join_non_empty(separator: str, *parts: Column | str) -> Column:
    """Concatenate `parts` with `separator`, skipping nulls and empty strings."""
    return concat_ws(separator, *map(non_empty, parts))


@functools.cache
def _accent_table() -> tuple[str, str]:
    """Build the `translate` arguments that map lowercase letters to their base forms."""
    base_letters = {}
    for letter in map(chr, range(0x80, _END_OF_ACCENTED_LETTERS)):
        base = re.sub(_ACCENT, "", unicodedata.normalize("NFD", letter)).casefold()
        base = _STROKED_LETTERS.get(base, base)
        if (
            letter.isalpha()
            and letter == letter.lower()
            and len(base) == 1
            and base != letter
        ):
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())
