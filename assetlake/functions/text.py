"""String and JSON-text column expressions used to clean profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assetlake.functions.numeric import col

# Text values that mean "no value" in free-text profile fields.
EMPTY_TEXTS = ("", "null")

# JSON objects that mean "no platforms" once white space and key order are ignored.
EMPTY_PLATFORM_OBJECTS = ('{"":""}', '{"":null}')


def sentinel_to_null(x, values=EMPTY_TEXTS) -> Column:
    """NULL for the given sentinel texts; no trimming, exact comparison."""
    c = col(x)
    return F.when(~c.isin(*values), c)


def prefixed(prefix: str, x) -> Column:
    """``prefix`` followed by the cleaned value, NULL when the value is empty."""
    return F.concat(F.lit(prefix), sentinel_to_null(x))


def first_url(x) -> Column:
    """First URL of a field that holds either one URL or a JSON array of URLs.

    Text without ``[`` is kept as it is; otherwise element 0 of the parsed
    array, NULL when the array is empty or the text does not parse.
    """
    c = sentinel_to_null(x)
    element = F.try_variant_get(F.try_parse_json(c), "$[0]", "string")
    return F.when(~c.contains("["), c).otherwise(element)


def clean_platforms(x) -> Column:
    """``'{}'`` for NULL or an object whose only key is empty; otherwise unchanged."""
    c = col(x)
    canonical = F.to_json(F.try_parse_json(c))
    return F.when(c.isNull() | canonical.isin(*EMPTY_PLATFORM_OBJECTS), F.lit("{}")).otherwise(c)


def json_string_array(x) -> Column:
    """Parse JSON text as ``array<string>``; NULL when it is not such an array."""
    parsed = F.try_parse_json(col(x))
    return F.when(F.schema_of_variant(parsed).startswith("ARRAY"),
                  F.try_variant_get(parsed, "$", "array<string>"))


def horizon_label(rank) -> Column:
    """Rank n becomes ``'n-day-forecast'``."""
    return F.format_string("%d-day-forecast", col(rank))
