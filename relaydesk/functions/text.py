"""Text expressions: white space, the headline lexicon, words and sentences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the ends of a text: the Unicode White_Space characters
# plus the information separators U+001C to U+001F, which is exactly the set for
# which Python's str.isspace() is true (29 characters, all below U+3001).
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# The same set as a Java regex character class.
WHITE_SPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in WHITE_SPACE) + "]"

# Headline sentiment lexicon: terms that add one and terms that subtract one when
# they occur anywhere in the lower-cased text (substring match, once per term).
POSITIVE_TERMS = ("surge", "profit", "gain", "growth", "success", "ai", "new")
NEGATIVE_TERMS = ("scandal", "loss", "lawsuit", "drop", "failure", "layoff")


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (see :data:`WHITE_SPACE`)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return strip_ws(text) == F.lit("")


def term_hits(text: Column, terms) -> Column:
    """How many of ``terms`` occur in the lower-cased text; each term counts once.

    ``contains`` compares bytes; ``instr`` would also count characters as it scans,
    which makes it several times slower on long texts.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    hits = [lowered.contains(t).cast("int") for t in terms]
    return reduce(lambda a, b: a + b, hits).cast("int")


def positive_hits(text: Column, terms=POSITIVE_TERMS) -> Column:
    return term_hits(text, terms)


def negative_hits(text: Column, terms=NEGATIVE_TERMS) -> Column:
    return term_hits(text, terms)


def lexicon_score(text: Column, positive=POSITIVE_TERMS, negative=NEGATIVE_TERMS) -> Column:
    """Positive hits minus negative hits, an int from -len(negative) to len(positive)."""
    return (term_hits(text, positive) - term_hits(text, negative)).cast("int")


WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased, in order."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0)),
                       lambda w: F.lower(w))


# A sentence ends after '.', '!' or '?' when white space or the end of text follows.
SENTENCE_BREAK = r"(?<=[.!?])(?=" + WHITE_SPACE_CLASS + r")"


def sentences(text: Column) -> Column:
    """Sentences of a text, each stripped, empty pieces dropped, in order."""
    pieces = F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK, -1)
    return F.filter(F.transform(pieces, strip_ws), lambda s: s != F.lit(""))


def split_lines(text: Column) -> Column:
    """Lines of a text split at each LF, one trailing CR removed from each."""
    return F.transform(F.split(text, "\n", -1), lambda s: F.regexp_replace(s, "\r\\z", ""))
