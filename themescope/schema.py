"""Column names, table schemas and character sets shared by every module."""

from __future__ import annotations

import string

from pyspark.sql import types as T

KEY = "comment_unique_key"

# Where the original comment key is kept while spans are grouped by another one.
INPUT_KEY = "_input_key"
TEXT = "cleaned_comment"

# Prefix of the stand-in key given to rows without a comment key; such a row
# is a comment of its own, even if another one equals it.
KEYLESS_PREFIX = "\u0000keyless:"

# Place of a text among the texts that share a grouping key, where rows know it.
TEXT_ORD = "_text_ord"

# The 29 code points for which Python's str.isspace() is true: these decide
# what "white space" means for stripping, word splitting and boundary repair.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The 32 ASCII punctuation marks.
ASCII_PUNCTUATION = string.punctuation

# Characters removed from the end of a span by boundary repair: ASCII
# punctuation except '!' and '?', plus white space.
TRIM_CHARS = ASCII_PUNCTUATION.replace("!", "").replace("?", "") + WHITESPACE

# Marks that boundary repair takes in when they follow a span directly.
ABSORBED_MARKS = ("!", "?")

DEFAULT_THRESHOLD = 0.5

SPAN_COLUMNS = [
    KEY,
    "theme",
    "span_ord",
    "theme_text",
    "theme_start_char",
    "theme_end_char",
    "theme_start_token",
    "theme_end_token",
    "score",
]

RAW_SPAN_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("theme", T.StringType()),
        T.StructField("span_ord", T.IntegerType()),
        T.StructField("theme_text", T.StringType()),
        T.StructField("theme_start_char", T.LongType()),
        T.StructField("theme_end_char", T.LongType()),
        T.StructField("theme_start_token", T.LongType()),
        T.StructField("theme_end_token", T.LongType()),
        T.StructField("score", T.FloatType()),
    ]
)

COMMENT_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType()), T.StructField(TEXT, T.StringType())]
)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("posted_date", T.DateType()),
        T.StructField(TEXT, T.StringType()),
    ]
)


def regex_class(chars: str, negate: bool = False) -> str:
    """A Java regex character class matching exactly ``chars``."""
    body = "".join("\\x{%04X}" % ord(c) for c in chars)
    return "[" + ("^" if negate else "") + body + "]"


WHITESPACE_CLASS = regex_class(WHITESPACE)
