"""Column expressions for words, tokens and terms.

Everything here is a built-in Spark expression (Java regular expressions and
higher-order array functions), so it runs inside whole-stage code generation
with no Python in the loop.

Three notions are kept apart:

* a *word* (``word_count``) is a maximal run of non-white-space characters, with
  white space as Python's ``str.isspace`` defines it;
* a *token* (``tokenize``) is a word or punctuation token of the cleaning step;
* a *term* (``extract_terms``) is a run of two or more word characters of the
  cleaned text, the unit that TF-IDF counts.

Word characters are the Unicode letter and number categories and underscore.
Spark follows the JVM's Unicode tables, so code points added in the newest
Unicode versions may be classified differently than in a newer Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace: Unicode White_Space plus the separators U+001C..U+001F.
WHITESPACE = r"\s\x1c-\x1f"
WORD_RUN = rf"(?U)[^{WHITESPACE}]+"
NON_BLANK = rf"(?U)[^{WHITESPACE}]"
EDGE_WHITESPACE = rf"(?U)^[{WHITESPACE}]+|[{WHITESPACE}]+$"

WORD_CHAR = r"[\p{L}\p{N}_]"

# One token of the cleaning tokenizer, tried left to right:
#   a word, where a single - . / or ' between word characters joins them;
#   a run of two or more dots or hyphens;
#   any other single non-white-space character (combining marks included).
TOKEN_PATTERN = (
    rf"(?U){WORD_CHAR}+(?:[-./']{WORD_CHAR}+)*"
    r"|\.{2,}|-{2,}"
    rf"|[^{WHITESPACE}]"
)

# A TF-IDF term: a maximal run of at least two word characters.
TERM_PATTERN = rf"{WORD_CHAR}{{2,}}"

# The 32 ASCII punctuation characters, in code-point order (Python's
# string.punctuation). A token that is a contiguous piece of it is punctuation.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PUNCTUATION_PIECES = ["", *(PUNCTUATION[i:j] for i in range(32) for j in range(i + 1, 33))]


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_RUN)).cast("long")


def is_blank(text: Column) -> Column:
    """True for null text and text made only of white space."""
    return text.isNull() | ~text.rlike(NON_BLANK)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode), like ``str.strip``."""
    return F.regexp_replace(text, EDGE_WHITESPACE, "")


def n_chars(text: Column) -> Column:
    """Number of Unicode code points, no normalisation."""
    return F.char_length(F.coalesce(text, F.lit(""))).cast("long")


def _split_clitic(token: Column) -> Column:
    """One token as an array of one or two tokens.

    ``don't`` becomes ``do``, ``n't``; otherwise a final apostrophe followed
    only by letters is split off (``it's`` becomes ``it``, ``'s``). A lone
    ``n't`` stays whole.
    """
    return (
        F.when(token == "n't", F.array(token))
        .when(
            token.rlike(r".n't$"),
            F.array(F.regexp_extract(token, r"^(.+)n't$", 1), F.lit("n't")),
        )
        .when(
            token.rlike(r"^.+'\p{L}+$"),
            F.array(
                F.regexp_extract(token, r"^(.+)('\p{L}+)$", 1),
                F.regexp_extract(token, r"^(.+)('\p{L}+)$", 2),
            ),
        )
        .otherwise(F.array(token))
    )


def tokenize(body: Column) -> Column:
    """Lower-case ``body`` and split it into word and punctuation tokens."""
    raw = F.regexp_extract_all(F.lower(F.coalesce(body, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    return F.flatten(F.transform(raw, _split_clitic))


def is_punctuation_piece(token: Column) -> Column:
    """True when ``token`` is a contiguous substring of the ASCII punctuation."""
    return F.lit(PUNCTUATION).contains(token)


def extract_terms(text: Column) -> Column:
    """All TF-IDF terms of ``text`` in order, repeats kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), 0)


def compact(title: Column, text: Column) -> Column:
    """Title, one space, text; null parts count as empty strings."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(text, F.lit("")))
