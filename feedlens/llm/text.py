"""Words of a text, and where intermediate tables go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import job_dir

# Words are what ASCII blanks (space, tab, line ends, form feeds) separate.
BLANKS = r"[ \t-\r]+"


def text_or_empty(text: str | Column) -> Column:
    """The text; a null counts as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """Lower-case words of a text, in order; none for a blank, empty or null text."""
    return F.array_remove(F.split(F.lower(text_or_empty(text)), BLANKS), "")


def plain_words(text: str | Column) -> Column:
    """Lower-case runs of letters and digits, so that punctuation does not tell texts apart."""
    return F.array_remove(F.split(F.lower(text_or_empty(text)), r"[^\p{L}\p{N}]+"), "")


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for a null."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^ \t-\r]+")).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read again.

    Cuts the lineage, so that lost executors cost a read and not the work before it.
    """
    path = f"{job_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
