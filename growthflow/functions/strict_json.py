"""JSON parsing that accepts exactly one well-formed value of the expected type."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, size, when, xxhash64

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse text as exactly one JSON value of the given Spark type, or return null.

    On its own, ``from_json`` ignores trailing content, returns partial results for corrupt records
    and accepts a single object as an array. Wrapping the text in an envelope between two sentinels
    detects all three in one pass: the envelope is then corrupt or has unexpected contents. Each
    sentinel is a value of the same type containing a hash of the text, so input that closes the
    envelope or opens another cannot forge one. The type's first leaf field must be a string.
    """
    prefix, suffix, field_path = _locate_first_string(data_type)
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit(prefix), text_hash, lit(suffix))
    envelope = from_json(
        concat(
            lit('{"values":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
        ),
        f"values array<{data_type}>, damaged string",
        _OPTIONS,
    )
    values = envelope["values"]

    def is_sentinel(index: int) -> Column:
        value = get(values, index)
        for field in field_path:
            value = value[field] if field else get(value, 0)
        return value == text_hash

    is_valid = (
        envelope["damaged"].isNull()
        & (size(values) == 3)
        & is_sentinel(0)
        & is_sentinel(2)
    )
    return when(is_valid, get(values, 1))


def _locate_first_string(data_type: str) -> tuple[str, str, list[str | None]]:
    """Return the JSON prefix, JSON suffix and field path of a type's first string field."""
    type_name, _, inner_type = data_type.strip().partition("<")
    if type_name == "array":
        prefix, suffix, field_path = _locate_first_string(inner_type)
        return f"[{prefix}", f"{suffix}]", [None, *field_path]
    if type_name == "struct":
        field, _, inner_type = inner_type.partition(":")
        prefix, suffix, field_path = _locate_first_string(inner_type)
        return f'{{"{field}":{prefix}', f"{suffix}}}", [field, *field_path]
    if not type_name.startswith("string"):
        raise ValueError(f"The first field must be a string, not {type_name}.")
    return '"', '"', []
