"""Column helpers for white space and words shared by the corpus jobs.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \n\t\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]++"


def without_white_space(text: Column) -> Column:
    """The text with every white-space character deleted; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
