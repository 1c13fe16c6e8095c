"""Column functions that read typed values out of parsed (VARIANT) feed documents.

A feed page is parsed once into Spark's VARIANT type; every field is then read
by path. ``json_value`` enforces the JSON type of a field: a value of another
JSON type reads as NULL rather than being coerced (the string "7" is not an id).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_KINDS = {
    "string": ["STRING"],
    "bigint": _INTEGER_KINDS,
    "int": _INTEGER_KINDS,
    "boolean": ["BOOLEAN"],
}

# ISO-8601 text: a date, optionally a time (HH:MM or HH:MM:SS) with an optional
# fraction, optionally a zone (Z or +HH:MM / -HH:MM). Group 1 is the date and
# time; the fraction and zone are dropped, not applied.
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2})?)?)(?:(?<=:\d{2})\.\d+)?(?:Z|[+-]\d{2}:\d{2})?\z"
)

# A plain decimal number written as text, allowing Unicode white space around it: shops
# paste prices with no-break spaces.
PRICE_TEXT_PATTERN = r"^\p{IsWhite_Space}*+(-?\d+(?:\.\d+)?)\p{IsWhite_Space}*+\z"


def json_value(doc: Column, path: str, spark_type: str) -> Column:
    """The value at ``path`` when its JSON type matches ``spark_type``, else NULL."""
    value = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(value)
    return F.when(kind.isin(_KINDS[spark_type]), F.try_variant_get(value, "$", spark_type))


def strict_json(text: Column) -> Column:
    """``text`` parsed into a VARIANT; NULL unless all of it is one JSON value.

    The parser stops after the first value, so the text is parsed as the first of two
    array elements. The second is a hash of the text, which no text can foresee, so
    trailing text can't pass for it. Repeated keys in an object are read only in
    sessions prepared by ``accept_repeated_keys``; the last one counts.
    """
    mark = F.hex(F.xxhash64(text))
    both = json_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), "$")
    only = (F.size(both) == 2) & (F.try_variant_get(both[1], "$", "string") == mark)
    return F.when(only, both[0])


def json_array(doc: Column, path: str) -> Column:
    """The array at ``path`` as ARRAY<VARIANT>, or NULL when it is not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def normalize_timestamp(text: Column) -> Column:
    """ISO-8601 text to a wall-clock TIMESTAMP_NTZ to the second; bad input gives NULL.

    The written local date and time are kept and any offset is ignored, so the
    result does not depend on the session time zone. Impossible dates and
    times give NULL.

    ``text`` is used once: Spark works an expression out again wherever it is repeated
    below a condition, and here it reads a field of a document.
    """
    return F.regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_price(value: Column) -> Column:
    """A price from a feed value: a JSON number, or a string holding a plain number.

    Anything else (empty or grouped text, 'NaN', '12d', booleans) gives NULL,
    and no result is NaN or infinite.
    """
    kind = F.schema_of_variant(value)
    numeric = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
    text = F.try_variant_get(value, "$", "string")
    from_text = F.regexp_extract(text, PRICE_TEXT_PATTERN, 1)
    number = (
        F.when(numeric, F.try_variant_get(value, "$", "double"))
        .when(kind == "STRING", from_text.try_cast("double"))
    )
    return F.when(F.abs(number) < float("inf"), number)  # NaN sorts above infinity


def tags_json(product: Column) -> Column:
    """The product's tags as JSON text; '[]' when tags are missing or not a list."""
    tags = F.try_variant_get(product, "$.tags", "variant")
    return F.when(json_array(product, "$.tags").isNotNull(), F.to_json(tags)).otherwise(F.lit("[]"))


def image_fields(doc: Column, path: str, prefix: str) -> list[Column]:
    """``<prefix>_url``, ``_width`` and ``_height`` from the image object at ``path``."""
    return [
        json_value(doc, f"{path}.src", "string").alias(f"{prefix}_url"),
        json_value(doc, f"{path}.width", "int").alias(f"{prefix}_width"),
        json_value(doc, f"{path}.height", "int").alias(f"{prefix}_height"),
    ]
