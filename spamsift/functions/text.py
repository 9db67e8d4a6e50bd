"""Text feature expressions: tokens, stop-word removal and character length.

They reproduce the semantics of Spark ML's ``Tokenizer`` and default English
``StopWordsRemover`` as native SQL expressions, so they stay inside whole-stage
code generation and also apply to columns that may be null.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex ``\s``: space, tab, line feed, vertical tab, form feed, carriage return.
# No-break and other Unicode spaces are ordinary characters.
WHITESPACE = r"\s"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """The standard 181-word English stop-word list (Spark ML's default), in its file order."""
    text = resources.files(__package__).joinpath("stop_words_english.txt").read_text("utf-8")
    return tuple(word for word in text.split("\n") if word)


def tokenize(text: Column) -> Column:
    """Lower-case, then split at every single whitespace character.

    Leading and repeated whitespace give empty tokens, trailing empty tokens are
    dropped, ``''`` gives ``['']`` and an all-whitespace text gives ``[]``.
    """
    lowered = F.lower(text)
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(text.rlike(r"\A\s+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(lowered, r"\s+\z", ""), WHITESPACE, -1))
    )


def is_stop_word(token: Column, words: tuple[str, ...] | None = None) -> Column:
    return token.isin(list(words or english_stop_words()))


def remove_stop_words(tokens: Column, words: tuple[str, ...] | None = None) -> Column:
    """Tokens minus stop words, keeping order, repeats and the empty token."""
    stop = list(words or english_stop_words())
    return F.filter(tokens, lambda token: ~token.isin(stop))


def terms(text: Column) -> Column:
    """Model terms of a text: tokens without stop words."""
    return remove_stop_words(tokenize(text))


def text_length(text: Column) -> Column:
    """Length in Unicode code points, the dense feature appended to every vector."""
    return F.length(text).cast("int")
