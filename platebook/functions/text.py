"""Normalization and matching of plate and location strings."""

import re
import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    like,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    translate,
    upper,
    when,
)

# Unicode blocks containing Latin letters with diacritics: Latin-1 to Extended-B, and Extended Additional.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))

_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, chain(*_LATIN_BLOCKS))
    if not unicodedata.is_normalized("NFD", letter)
}

# Match the combining mark first, because that test is much cheaper than looking up a letter's script.
_MARKS_ON_LATIN_LETTER = r"\p{M}(?<=\p{IsLatin}\p{M})\p{M}*"


def fold(text: Column) -> Column:
    """Normalize a string for matching: convert to upper case and strip accents and trailing spaces.

    Accents are diacritics on Latin letters, precomposed or combining. Leading spaces and punctuation are
    preserved, null stays null and '' is distinct from null. The result is a plain string, so it can be
    hashed as a join or grouping key.
    """
    unaccented = translate(
        regexp_replace(text, _MARKS_ON_LATIN_LETTER, ""),
        "".join(_BASE_LETTERS),
        "".join(_BASE_LETTERS.values()),
    )
    is_ascii = octet_length(text) == length(text)
    return rtrim(upper(when(is_ascii, text).otherwise(unaccented)))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or only spaces. Null input returns null."""
    return rtrim(text) == ""


def is_unread(plate: Column) -> Column:
    """Check whether the camera failed to read the plate (null, empty or only spaces)."""
    return plate.isNull() | is_blank(plate)


def matches_wildcard(text: Column, pattern: str) -> Column:
    """Match the entire normalized string against a pattern where ``*`` is any characters and ``?`` is one."""
    escaped = re.sub(r"([\\%_])", r"\\\1", pattern)
    return like(fold(text), fold(lit(escaped.replace("*", "%").replace("?", "_"))))
