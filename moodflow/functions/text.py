"""Text cleaning and analysis as Spark column expressions.

The analysis turns free text into the ordered list of terms that the model
is trained on and scores: word tokens, possessives stripped, lower-cased,
English stop words removed, Porter stems, and terms holding a digit or a full
stop dropped.  Everything except stemming runs inside the JVM; stemming is an
Arrow UDF that stems each different word of a batch once, because Spark has no
built-in Porter stemmer.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from moodflow.functions.porter import porter_stem
from moodflow.session import ship_package

# Word tokens: letter runs that may hold an apostrophe, full stop or colon
# between letters, digit runs that may hold separators between digits, and
# underscores, all glued together.  Hyphens, @, # and emoticons split words.
# Possessive quantifiers keep no way back, so that a token may be of any length.
TOKEN_PATTERN = (
    r"(?:\p{L}[\p{L}\p{M}]*+(?:['’.:]\p{L}[\p{L}\p{M}]*+)*+"
    r"|\p{Nd}++(?:['’.,;]\p{Nd}++)*+|_)++"
)

# Tokens longer than this many characters are discarded.
MAX_TOKEN_LENGTH = 255

# English stop words removed by the analysis (33 words, negations included).
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in",
    "into", "is", "it", "no", "not", "of", "on", "or", "such", "that", "the",
    "their", "then", "there", "these", "they", "this", "to", "was", "will",
    "with",
)

# Characters that remove a whole term: ASCII digits and the full stop.
NUMERIC_TERM_PATTERN = "[0-9.]"

# Whitespace collapsed by clean_text: space, tab, LF, VT, FF, CR.
_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def clean_text(text: Column) -> Column:
    """Remove double quotes, collapse whitespace runs to one space, trim spaces."""
    no_quotes = F.translate(text, '"', "")
    collapsed = F.regexp_replace(no_quotes, _WHITESPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ +| +\z", "")


def written_words(text: Column) -> Column:
    """The word tokens of a text as they are written; null or empty text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def tokenize_words(text: Column) -> Column:
    """Split text into lower-cased word tokens, possessive ``'s`` removed.

    Order and repeats are kept; null or empty text gives an empty array.
    """
    return _lowered(written_words(text))


def _lowered(raw: Column) -> Column:
    # Few tokens start with an underscore or end in s, and only those go through a pattern.
    kept = F.filter(
        raw, lambda t: (F.length(t) <= MAX_TOKEN_LENGTH) & ~(t.startswith("_") & t.rlike("^_++$"))
    )
    ends_in_s = lambda t: t.endswith("s") | t.endswith("S")
    return F.transform(
        kept, lambda t: F.lower(F.when(ends_in_s(t), F.regexp_replace(t, "['’][sS]$", "")).otherwise(t))
    )


def remove_stopwords(tokens: Column, words=STOP_WORDS) -> Column:
    """Drop every token that is one of ``words``."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def drop_numeric_terms(terms: Column) -> Column:
    """Drop every term that contains an ASCII digit or a full stop."""
    return F.filter(terms, lambda t: ~t.rlike(NUMERIC_TERM_PATTERN))


@lru_cache(maxsize=50_000)  # some 10 MB in each worker
def _stem_cached(token: str) -> str:
    return porter_stem(token)


@F.arrow_udf(ArrayType(StringType()))
def _stem_arrays(tokens: pa.Array) -> pa.Array:
    words = tokens.flatten().dictionary_encode()
    stems = pa.array([None if w is None else _stem_cached(w) for w in words.dictionary.to_pylist()], pa.string())
    # Null arrays hold no words; ``flatten`` leaves them out.
    sizes = pc.fill_null(pc.list_value_length(tokens), 0)
    ends = pc.cumulative_sum(sizes)
    offsets = pa.concat_arrays([pa.array([0], ends.type), ends])
    return pa.ListArray.from_arrays(offsets, stems.take(words.indices), mask=tokens.is_null())


def stem_terms(tokens: Column) -> Column:
    """Replace each token by its Porter stem, keeping order and repeats."""
    ship_package()
    return _stem_arrays(tokens)


def analyze(text: Column) -> Column:
    """Full analysis of a text column into its ordered terms.

    Equal to tokenize, remove stop words, stem, then drop numeric terms.  The
    numeric drop runs before stemming here because stemming only rewrites
    letter suffixes, so it can neither add nor remove a digit or full stop;
    fewer tokens then cross into Python.
    """
    return analyze_words(written_words(text))


def analyze_words(raw: Column) -> Column:
    """The terms of word tokens as :func:`written_words` gives them; each token is judged by itself."""
    return stem_terms(drop_numeric_terms(remove_stopwords(_lowered(raw))))
