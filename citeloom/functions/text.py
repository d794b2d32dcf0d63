"""Title cleaning and tokenisation."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StringType

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

MIN_TOKEN_LENGTH = 2
MAX_TOKEN_LENGTH = 15

# The lookbehind anchors matches at word starts, which keeps matching linear on very long words.
_WORD_WITH_AT_SIGN = r"(?U)(?<!\S)[^\s@]*+@\S*+\s?"
# Any whitespace except a single ASCII space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"(?U)\s{2,}+|[\s&&[^ ]]"
_LETTER_RUN = r"[\p{L}_]++"
_TERM = r"[\p{L}\p{N}_]{2,}+"


def is_non_empty(text: Column) -> Column:
    """Check that text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def trim_white_space(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def scrub(title: Column) -> Column:
    """Remove email addresses and apostrophes, and collapse each whitespace run to one space."""
    text = coalesce(title, lit(""))
    without_emails = regexp_replace(text, _WORD_WITH_AT_SIGN, "")
    text = when(text.contains("@"), without_emails).otherwise(text)
    return replace(regexp_replace(text, _IRREGULAR_WHITESPACE, " "), lit("'"))


def _remove_nonspacing_marks(texts: pa.Array) -> pa.Array:
    def remove_marks(text: str) -> str:
        text = unicodedata.normalize("NFD", text)
        for character in set(text):
            if not character.isascii() and unicodedata.category(character) == "Mn":
                text = text.replace(character, "")
        return unicodedata.normalize("NFC", text)

    replacements = pa.array(
        map(remove_marks, texts.drop_null().to_pylist()), texts.type
    )
    return pc.replace_with_mask(texts, texts.is_valid(), replacements)


def strip_accents(text: Column) -> Column:
    """Remove non-spacing marks.

    Spark has no Unicode normalisation, so this uses an Arrow UDF. ASCII text is not sent to it.
    """
    non_ascii_text = when(octet_length(text) > length(text), text)
    return coalesce(
        arrow_udf(_remove_nonspacing_marks, StringType())(non_ascii_text), text
    )


def word_tokens(text: Column, max_length: int = MAX_TOKEN_LENGTH) -> Column:
    """Tokenise for topic modelling: lowercase, accent-free runs of letters and underscores.

    Tokens that are too short or too long, or that start with an underscore, are dropped entirely.
    """
    tokens = regexp_extract_all(strip_accents(lower(text)), lit(_LETTER_RUN), 0)
    return F.filter(
        tokens,
        lambda token: length(token).between(MIN_TOKEN_LENGTH, max_length)
        & ~token.startswith("_"),
    )


def index_terms(text: Column) -> Column:
    """Tokenise for TF-IDF: lowercase runs of two or more letters, numbers or underscores."""
    return regexp_extract_all(lower(text), lit(_TERM), 0)
