"""Column expressions that clean and tokenize post text.

Everything but the ASCII fold runs inside the JVM as built-in expressions, so the
steps fuse into one whole-stage-codegen projection.  The fold needs Unicode
compatibility decomposition, which Spark SQL lacks; it is an Arrow-batched pandas UDF
that only receives the texts that hold non-ASCII characters.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every run of Unicode white space (Java's White_Space class under (?U)).
UNICODE_SPACE_RUN = r"(?U)\s+"
# The six ASCII white-space characters a whitespace tokenizer splits at.
ASCII_SPACE_CHARS = "[ \\t\\n\\x0B\\f\\r]"
NON_ASCII = r"[^\x00-\x7F]"
# A handle: @ and 1-15 ASCII word characters, not preceded by a word character or @.
HANDLE = r"(?<![A-Za-z0-9_@])@[A-Za-z0-9_]{1,15}"
# A run of three or more equal characters (a line break never counts).
LENGTHENING = r"(.)\1{2,}"
# HTML entities decoded before tokenizing; &amp; comes last so "&amp;lt;" stays "&lt;".
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]
# Social-media token pattern: URL, e-mail address, emoticon, arrow, hashtag, word with
# inner apostrophe/underscore/hyphen, number with separators, word, ellipsis, any other
# non-space character.  The first alternative that matches at a position wins.
TOKEN_PATTERN = (
    r"https?://\S+|[\w.+-]+@[\w-]+(?:\.[\w-]+)+|[:;=]-?[()dDpP]|-+>|#[\p{L}\p{N}_]+"
    r"|\p{L}+(?:['_-]\p{L}+)+|\d+(?:[.,:/-]\d+)+|[\p{L}\p{N}_]+|\.{2,}|\S"
)


def _lit(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_text(text: Column | str) -> Column:
    """Lower-case and collapse every run of Unicode white space to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_lit(text)), UNICODE_SPACE_RUN, " "))


def _fold_one(value):
    if value is None:
        return None
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(T.StringType())
def _fold_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_fold_one, na_action="ignore")


def ascii_fold(text: Column | str) -> Column:
    """NFKD-decompose and drop every non-ASCII code point (é -> e, … -> ..., ™ -> TM).

    ASCII-only texts bypass Python: the UDF sees null for them and the original is kept.
    """
    text = _lit(text)
    needs_fold = text.rlike(NON_ASCII)
    return F.coalesce(_fold_udf(F.when(needs_fold, text)), text)


def strip_handles(text: Column | str) -> Column:
    """Replace @mentions with a space; e-mail addresses are kept."""
    return F.regexp_replace(_lit(text), HANDLE, " ")


def reduce_lengthening(text: Column | str) -> Column:
    """Cut every run of one repeated character to three."""
    return F.regexp_replace(_lit(text), LENGTHENING, "$1$1$1")


def decode_entities(text: Column | str) -> Column:
    out = _lit(text)
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def social_tokens(text: Column | str) -> Column:
    """Entities, handles, runs, then the token pattern; tokens lower-cased."""
    prepared = reduce_lengthening(strip_handles(decode_entities(text)))
    tokens = F.regexp_extract_all(prepared, F.lit(TOKEN_PATTERN), 0)
    return F.transform(tokens, F.lower)


def strip_retweet(tokens: Column | str) -> Column:
    """Drop the first two tokens when the first is exactly ``rt``."""
    tokens = _lit(tokens)
    return F.when(F.get(tokens, 0) == F.lit("rt"), F.slice(tokens, 3, F.size(tokens))).otherwise(tokens)


def clean_tokens(text: Column | str) -> Column:
    """The cleaned token list of the training cleaner (before dropping empty posts)."""
    return strip_retweet(social_tokens(ascii_fold(normalize_text(text))))


def whitespace_tokens(text: Column | str, keep_empty: bool = False) -> Column:
    """Lower-case and split at ASCII white space, as clustering tokenizes.

    Empty pieces are dropped.  With ``keep_empty`` the pieces between repeated white
    space stay, as a plain split-at-each-space tokenizer keeps them, while trailing
    empty pieces are still dropped.
    """
    lowered = F.lower(_lit(text))
    if not keep_empty:
        return F.filter(F.split(lowered, ASCII_SPACE_CHARS), lambda t: t != F.lit(""))
    trimmed = F.regexp_replace(lowered, ASCII_SPACE_CHARS + "+$", "")
    pieces = F.split(trimmed, ASCII_SPACE_CHARS)
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(pieces)


def space_tokens(clean_text: Column | str) -> Column:
    """Tokens of a cleaned line: split at single spaces, empty pieces dropped."""
    return F.filter(F.split(_lit(clean_text), " "), lambda t: t != F.lit(""))
