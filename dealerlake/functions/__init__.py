"""Column expressions for cleaning and labelling dealer data."""

from dealerlake.functions.cleaning import (
    clean_price,
    clean_region,
    clean_street,
    dob_outcome,
    feed_null,
    format_street,
    is_company_name,
    match_key,
    model_key,
    normalize_service_type,
    parse_dob,
    parse_feed_integer,
    parse_feed_timestamp,
    round_to_second,
    strip_accents,
    strip_street_tokens,
)
from dealerlake.functions.labels import (
    age_band,
    completed_years,
    month_label,
    price_class,
    service_priority,
    year_label,
)

__all__ = [
    "age_band",
    "clean_price",
    "clean_region",
    "clean_street",
    "completed_years",
    "dob_outcome",
    "feed_null",
    "format_street",
    "is_company_name",
    "match_key",
    "model_key",
    "month_label",
    "normalize_service_type",
    "parse_dob",
    "parse_feed_integer",
    "parse_feed_timestamp",
    "price_class",
    "round_to_second",
    "service_priority",
    "strip_accents",
    "strip_street_tokens",
    "year_label",
]
