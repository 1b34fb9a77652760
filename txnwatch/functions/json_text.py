"""JSON parsing and serialization. Malformed input yields null instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnwatch.functions.columns import ColumnOrName, as_column
from txnwatch.functions.times import ISO_PATTERN

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: ColumnOrName, field_types: Mapping[str, str]) -> Column:
    """Parse top-level fields into a struct, or return null unless `text` is one valid JSON object.

    A type mismatch, such as a quoted number in a `double` field, nulls only that field. A `string`
    field accepts any JSON value as text; use `variant` to distinguish the original types.

    `from_json` alone is too lenient: it ignores trailing content and can treat a syntax error as
    a type mismatch. Neither applies if the input ends at its first closing brace and no field is
    null, so those inputs take a fast path that skips the second parse.
    """
    ends_at_first_brace = as_column(text).endswith("}") & (
        F.size(F.split(text, r"\}")) == 2
    )

    def null_if_malformed(parsed: Column) -> Column:
        has_all_fields = reduce(
            and_, (parsed[name].isNotNull() for name in field_types)
        )
        return F.when(
            (has_all_fields & ends_at_first_brace) | is_json_object(text), parsed
        )

    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    return F.get(
        F.transform(
            F.array(F.from_json(text, schema, _STRICT_JSON_OPTIONS)), null_if_malformed
        ),
        0,
    )


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether `text` is exactly one valid JSON object.

    The input is parsed as the first element of an array, followed by a sentinel. The sentinel
    holds the input's hash, so the input cannot spoof it, and it only parses as the second element
    if everything before it is a single valid object.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped_json, "array<struct<_seal: string>>", _STRICT_JSON_OPTIONS
    )
    return F.get(elements, 0).isNotNull() & F.get(elements, 1)["_seal"].eqNullSafe(
        sentinel
    )


def json_string(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def extract_json_strings(value: Column) -> Column:
    """Extract the strings from a variant holding a JSON array, dropping all other elements."""
    return F.array_compact(F.transform(value.try_cast("array<variant>"), json_string))


def to_json_object(*cols: ColumnOrName) -> Column:
    """Serialize columns to a JSON object with ISO 8601 timestamps, omitting null fields."""
    options = {"ignoreNullFields": "true", "timestampNTZFormat": ISO_PATTERN}
    return F.to_json(F.struct(*cols), options)
