"""Grouping texts that differ only in letter case and accents.

A collated group key would force a sort-based aggregate. Instead each text
is mapped to a normalised key (accents removed, upper-cased) and the
aggregation runs in two hash-based steps: first by the exact spellings, which
combines map-side and shrinks hot groups before the shuffle, then by the
normalised key over that much smaller result, where the shown spelling is the
smallest member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.functions.cleaning import match_key


def insensitive_group_sum(
    df: DataFrame,
    exact_keys: Sequence[str],
    text_keys: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    """Sum ``measures`` by ``exact_keys`` plus ``text_keys`` compared ignoring case and accents.

    ``measures`` maps output names to additive expressions (counts or sums).
    Null texts form a group of their own. Output columns: ``exact_keys``, then
    ``text_keys`` (each showing the group's smallest spelling), then the measures.
    """
    first = df.groupBy(*exact_keys, *text_keys).agg(*[expr.alias(name) for name, expr in measures.items()])
    return merge_spellings(first, exact_keys, text_keys, list(measures))


def merge_spellings(
    sums: DataFrame, exact_keys: Sequence[str], text_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add up the ``measures`` of rows whose texts differ only in case and accents (the second step alone).

    For rows that are already summed closely enough not to need the first step.
    """
    keyed = sums.select(
        *exact_keys,
        *[match_key(F.col(t)).alias(f"_key_{t}") for t in text_keys],
        *text_keys,
        *measures,
    )
    second = keyed.groupBy(*exact_keys, *[f"_key_{t}" for t in text_keys]).agg(
        *[F.min(t).alias(t) for t in text_keys],
        *[F.sum(m).alias(m) for m in measures],
    )
    return second.select(*exact_keys, *text_keys, *measures)
