"""Strict parsing of response bodies expected to contain a single JSON array of objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MAP_SCHEMA = "map<string, string>"
VARIANT_MAP_SCHEMA = "map<string, variant>"
VALUE_ONLY_SCHEMA = "struct<V: string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_json_objects(column: str, element_schema: str = STRING_MAP_SCHEMA) -> Column:
    """Parse the body as an array of ``element_schema``; null unless it is one valid object array.

    ``from_json`` ignores anything after the first JSON value, so two concatenated responses would
    be accepted as one. To detect this, the body is wrapped in an envelope that ends with its
    checksum. The parser only reaches the checksum if there is no truncation or trailing content.
    """
    checksum = F.crc32(column)
    envelope = F.concat(
        F.lit('{"arrays":['),
        column,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    schema = f"arrays array<array<{element_schema}>>, seal bigint, damaged string"

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["damaged"].isNull()
            & (parsed["seal"] == checksum)
            & (F.size(parsed["arrays"]) == 1)
            & F.forall(F.get(parsed["arrays"], 0), lambda element: element.isNotNull())
        )

    # Bind the parsed envelope to a lambda variable so Spark does not reparse it on each reference.
    valid_envelopes = F.filter(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)), is_valid
    )
    return F.get(valid_envelopes, 0)["arrays"][0]
