"""Column expressions that clean the dealer's raw text fields.

Every function takes and returns a ``Column`` built only from Spark's
built-in functions, so the expressions stay inside whole-stage code
generation and run the same on a laptop or a cluster.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.functions._columns import as_col

# Street prefixes removed from an address, in the order they are removed.
STREET_TOKENS = ("astra tower ", "jalan ", "jl.", "jl ")

# Prefix written in front of every cleaned street.
STREET_PREFIX = "Jl. "

# Birth-date shapes the cleaning accepts: a LIKE pattern (any character in
# each position) and the date format parsed for that shape.
DOB_SHAPES = (
    ("____-__-__", "yyyy-MM-dd"),
    ("____/__/__", "yyyy/MM/dd"),
    ("__/__/____", "dd/MM/yyyy"),
)

# Birth date used as a placeholder for "unknown" in the source system.
DOB_PLACEHOLDER = "1900-01-01"

# Text that the address feed uses for a missing value.
FEED_NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Timestamp text accepted by the feed: date, a space or 'T', time, optional fraction.
FEED_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def clean_price(col, on_error: str = "null") -> Column:
    """Price text as a signed 64-bit integer.

    Every '.' and ',' is deleted and white space at both ends is ignored; the
    rest must be an optional '-' followed by digits, else the result is null.
    Decimal parts are not understood: '1.250,50' gives 125050. With
    ``on_error="fail"`` a non-null text that does not parse fails the query.
    """
    raw = as_col(col)
    digits = F.regexp_replace(F.translate(raw, ".,", ""), r"^\s+|\s+$", "")
    parsed = F.when(digits.rlike(r"^-?[0-9]+$"), digits.try_cast("long"))
    if on_error == "fail":
        return F.when(raw.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("price is not a number: "), raw))
        )
    return parsed


def dob_shape_matches(col) -> Column:
    """True when the text has one of the accepted birth-date shapes."""
    c = as_col(col)
    cond = None
    for pattern, _ in DOB_SHAPES:
        cond = c.like(pattern) if cond is None else (cond | c.like(pattern))
    return F.coalesce(cond, F.lit(False))


def parse_dob(col, on_error: str = "null") -> Column:
    """Birth date from mixed-format text; null for other shapes or impossible dates.

    Dates before year 1 (such as '01/01/0000') count as impossible. With
    ``on_error="fail"`` a text of an accepted shape that is no real date fails
    the query instead.
    """
    c = as_col(col)
    expr = None
    for pattern, fmt in DOB_SHAPES:
        candidate = F.try_to_date(c, fmt)
        parsed = F.when(F.year(candidate) >= 1, candidate)
        expr = F.when(c.like(pattern), parsed) if expr is None else expr.when(c.like(pattern), parsed)
    if on_error == "fail":
        return F.when(~dob_shape_matches(c) | expr.isNotNull(), expr).otherwise(
            F.raise_error(F.concat(F.lit("birth date is no real date: "), c))
        )
    return expr


def dob_outcome(col) -> Column:
    """What cleaning makes of a birth-date text.

    'null_input', 'unknown_shape', 'impossible', 'placeholder' or 'parsed'.
    """
    c = as_col(col)
    parsed = parse_dob(c)
    return (
        F.when(c.isNull(), F.lit("null_input"))
        .when(~dob_shape_matches(c), F.lit("unknown_shape"))
        .when(parsed.isNull(), F.lit("impossible"))
        .when(parsed == F.lit(DOB_PLACEHOLDER).cast("date"), F.lit("placeholder"))
        .otherwise(F.lit("parsed"))
    )


def is_company_name(col, prefix: str = "pt") -> Column:
    """True when the lower-cased name starts with the company prefix."""
    return F.startswith(F.lower(as_col(col)), F.lit(prefix))


def strip_street_tokens(col, tokens=STREET_TOKENS) -> Column:
    """Lower-case the street, delete each token wherever it occurs, then trim spaces."""
    s = F.lower(as_col(col))
    for token in tokens:
        s = F.replace(s, F.lit(token), F.lit(""))
    return F.trim(s)


def format_street(col, prefix: str = STREET_PREFIX) -> Column:
    """Prefix the street and upper-case only its first character."""
    c = as_col(col)
    return F.concat(F.lit(prefix), F.upper(F.left(c, F.lit(1))), F.substr(c, F.lit(2)))


def clean_street(col) -> Column:
    """Standardised street: tokens stripped, then prefixed and capitalised."""
    return format_street(strip_street_tokens(col))


def clean_region(col) -> Column:
    """City or province: spaces trimmed at both ends, then upper-cased."""
    return F.upper(F.trim(as_col(col)))


def round_to_second(col) -> Column:
    """Round a zone-free timestamp to the nearest second, halves up."""
    shifted = as_col(col) + F.expr("INTERVAL 500 MILLISECONDS")
    seconds = F.extract(F.lit("SECOND"), shifted)
    fraction = seconds - F.floor(seconds)
    return shifted - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def feed_null(col, tokens=FEED_NULL_TOKENS) -> Column:
    """Null where the feed text is one of the missing-value tokens."""
    c = as_col(col)
    return F.when(~c.isin(*tokens), c)


def parse_feed_timestamp(col) -> Column:
    """Feed timestamp text as TIMESTAMP_NTZ, or null when it is not of the accepted form."""
    c = as_col(col)
    return F.when(c.rlike(FEED_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_feed_integer(col) -> Column:
    """Feed integer text (optional sign and digits) as a 64-bit integer, else null."""
    c = as_col(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("long"))


@lru_cache(maxsize=1)
def _accent_translation() -> tuple[str, str]:
    """Characters to replace by their unaccented base letter, and combining marks to delete.

    Built by rule from Unicode: a character whose canonical decomposition is a
    single base character plus combining marks maps to that base character;
    combining marks themselves are deleted.
    """
    mapped_from, mapped_to, dropped = [], [], []
    for code in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        if unicodedata.combining(ch):
            dropped.append(ch)
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            mapped_from.append(ch)
            mapped_to.append(base)
    return "".join(mapped_from) + "".join(dropped), "".join(mapped_to)


def strip_accents(col) -> Column:
    """Remove accents: decomposed base letters kept, combining marks dropped."""
    source, target = _accent_translation()
    return F.translate(as_col(col), source, target)


def model_key(col) -> Column:
    """Model name key: spaces trimmed at both ends, accents removed, upper-cased."""
    return F.upper(strip_accents(F.trim(as_col(col))))


def match_key(col) -> Column:
    """Key under which texts compare equal ignoring letter case and accents, but not spaces."""
    return F.upper(strip_accents(as_col(col)))


def normalize_service_type(col) -> Column:
    """Service type trimmed of spaces and upper-cased, so 'pm' and 'BP ' join 'PM' and 'BP'."""
    return F.upper(F.trim(as_col(col)))
