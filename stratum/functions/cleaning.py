"""Column-level cleaning of raw dump text.

Raw dump columns are all text.  Missing values are spelled as whole cells (``\\N`` or
``none``), lists are comma-joined, flags are ``0``/``1`` and years are digits that are
sometimes malformed.  These helpers turn such cells into SQL values with built-in Spark
expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Whole-cell spellings of a missing value in the dumps (case-sensitive, never trimmed).
NULL_TOKENS: tuple[str, ...] = ("\\N", "none")

# Text that is a whole base-10 integer once surrounding white space is ignored.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def qcol(name: str) -> Column:
    """Column reference that tolerates dots and other odd characters in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_if_sentinel(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the whole cell equals one of ``tokens``; the cell unchanged otherwise."""
    return F.when(c.isin(*tokens), F.lit(None).cast(StringType())).otherwise(c)


def null_sentinels(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace sentinel cells by null in every string column (or only in ``columns``).

    Non-string columns are left alone, so comparisons never force a cast.
    """
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    wanted = strings if columns is None else set(columns) & strings
    return df.select(
        *[
            null_if_sentinel(qcol(c), tokens).alias(c) if c in wanted else qcol(c)
            for c in df.columns
        ]
    )


def split_list(c: Column, separator: str = ",", drop_empty: bool = False) -> Column:
    """Split list text into an array without trimming or deduplicating; null stays null.

    Empty pieces are kept (``a,,b,`` has four) unless ``drop_empty`` is set.
    """
    parts = F.split(c, re.escape(separator), -1)
    if drop_empty:
        parts = F.filter(parts, lambda x: x != F.lit(""))
    return parts


def flag_to_boolean(c: Column, true_value: str = "1") -> Column:
    """True exactly when the cell equals ``true_value``; anything else, null included, false."""
    return c.eqNullSafe(F.lit(true_value))


def parse_int(c: Column) -> Column:
    """Integer that the text spells once surrounding white space is ignored, else null.

    ``' 2011'`` parses; ``'2015.0'``, ``'19O8'``, ``''`` and out-of-range values give null.
    """
    digits = F.regexp_extract(c, _INTEGER_TEXT, 1)
    return F.when(digits != F.lit(""), digits).try_cast("int")


def short_number(c: Column) -> Column:
    """The number that one to nine digits spell, white space around them ignored, else null."""
    digits = F.regexp_extract(c, r"^\s*([0-9]{1,9})\s*\z", 1)
    return F.when(digits != "", digits).cast("int")


def is_integer_text(c: Column) -> Column:
    """True when the text, surrounding white space ignored, is a whole number of any size."""
    return F.regexp_extract(c, _INTEGER_TEXT, 1) != F.lit("")


def is_ascii_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return c.rlike(r"^[0-9]+\z")


def usable_runtime(c: Column, low: int = 1, high: int = 1440) -> Column:
    """Runtime in minutes when the cleaned text is plain digits within [low, high], else null."""
    value = F.when(is_ascii_digits(c), c).try_cast("int")
    return F.when((value >= low) & (value <= high), value)


def decade_of(year: Column) -> Column:
    """First year of the decade holding ``year`` (null stays null)."""
    return year - F.pmod(year, F.lit(10))


@dataclass(frozen=True)
class TableSpec:
    """How one dump becomes a processed table.

    renames      raw column -> processed column (absent columns are ignored)
    lists        processed columns holding comma-joined lists, turned into arrays
    flags        processed columns holding ``1`` for true, turned into booleans
    null_tokens  whole-cell spellings of null
    """

    renames: Mapping[str, str]
    lists: Sequence[str] = ()
    flags: Sequence[str] = ()
    null_tokens: Sequence[str] = NULL_TOKENS
    list_separator: str = ","
    flag_true: str = "1"


def standardize(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename, null sentinels, split lists and parse flags in a single projection.

    Row count and column order are unchanged; only string columns are touched.
    """
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    out = []
    for raw in df.columns:
        name = spec.renames.get(raw, raw)
        c = qcol(raw)
        if name in spec.flags:
            out.append(flag_to_boolean(c, spec.flag_true).alias(name))
            continue
        if raw in strings:
            c = null_if_sentinel(c, spec.null_tokens)
        if name in spec.lists:
            c = split_list(c, spec.list_separator)
        out.append(c.alias(name))
    return df.select(*out)
