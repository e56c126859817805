"""Strict JSON parsing and encoding.

Objects are parsed into VARIANT, which distinguishes a missing field from a null one and a number
from a numeric string. Message validation depends on both distinctions.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField

from eventknit.functions import json_tokens
from eventknit.functions.times import ISO_PATTERN

cloudpickle.register_pickle_by_value(json_tokens)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SINGLE_STRING_PATTERN = rf"\A[ \t\r\n]*{_STRING_PATTERN}[ \t\r\n]*\z"
# Matches JSON with no negative zero and no numbers that Spark would parse as doubles.
_INTEGERS_ONLY_PATTERN = (
    rf'\A(?:{_STRING_PATTERN}|[^"0-9-]++|(?:0|-?[1-9][0-9]*+)(?![.eE]))*+\z'
)


@dataclass(frozen=True)
class JsonObject:
    """Lossless field access for strict JSON objects in a string or binary `column`.

    Spark's parser handles most rows, but rejects duplicate keys, very long strings and very deep
    nesting, and rounds decimals. Only those rows fall back to the token-based Python parser.
    Duplicate keys resolve to the last value. The other methods apply to the output of `parse`.
    """

    column: str

    def parse(self, df: DataFrame) -> DataFrame:
        text = self._text()
        use_fallback = F.isnull("_body") | ~text.rlike(_INTEGERS_ONLY_PATTERN)
        fallback_text = F.when(
            use_fallback & text.rlike(r"\A\s*\{") & F.is_valid_utf8(text), text
        )
        schema = "map<string, struct<json: string, text: string>>"
        exact_fields = _map_non_null(fallback_text, json_tokens.object_fields, schema)
        return with_json_object(df, text, "_body").withColumn(
            "_exact", _evaluate_once(exact_fields)
        )

    def is_valid(self) -> Column:
        return F.isnotnull("_body") | F.isnotnull("_exact")

    def has(self, name: str) -> Column:
        """Return whether a field is present, even if its value is null."""
        return (
            get_variant_field("_body", name).isNotNull() | self._exact(name).isNotNull()
        )

    def is_true(self, name: str) -> Column:
        value = _cast_if_type_matches(get_variant_field("_body", name), "BOOLEAN")
        return F.coalesce(value, self._exact(name).json == "true", F.lit(False))

    def string(self, name: str) -> Column:
        """Return a field's value if it is a JSON string, otherwise null."""
        return F.coalesce(get_string_field("_body", name), self._exact(name).text)

    def other(self, name: str) -> Column:
        """Return a field as compact JSON, or null if it is missing, null or a string."""
        return F.when(self.string(name).isNull(), self._compact(name))

    def text(self, name: str) -> Column:
        """Return decoded text for a string field, null if missing or null, else compact JSON."""
        return F.coalesce(self.string(name), self._compact(name))

    def json(self, name: str) -> Column:
        """Like `text`, but strings are also JSON-encoded, including the quotes."""
        # Serializing the VARIANT directly would create a new JSON writer for every row.
        quoted = F.btrim(
            F.to_json(F.array(get_string_field("_body", name))), F.lit("[]")
        )
        return F.coalesce(F.nullif(quoted, F.lit("null")), self._compact(name))

    def _text(self) -> Column:
        return F.col(self.column).cast("string")

    def _exact(self, name: str) -> Column:
        return F.col("_exact")[name]

    def _compact(self, name: str) -> Column:
        """Extract compact JSON from the source text, as VARIANT does not preserve field order."""
        exact = F.nullif(self._exact(name).json, F.lit("null"))
        extracted = F.get_json_object(self._text(), _build_json_path(name))
        return F.when(F.isnotnull("_exact"), exact).when(
            get_variant_field("_body", name).isNotNull(), extracted
        )


def extract_json_leaves(json_text: Column | str) -> Column:
    """Extract scalars and empty containers from valid JSON, preserving numbers as written."""
    schema = "array<struct<json_path: string, json_type: string, value_text: string>>"
    return _map_non_null(json_text, json_tokens.leaves, schema)


def with_json_object(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add `text` parsed as a VARIANT, or null unless it is exactly one JSON object in valid UTF-8.

    Objects that Spark's parser rejects also yield null; use `JsonObject` to parse those.
    """
    # Spark's parser ignores anything after the first value. Parse `[text, checksum]` and verify
    # that the second element is the checksum to rule out trailing content.
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    parsed = F.when(
        text.rlike(r"\A\s*\{") & F.is_valid_utf8(text), F.try_parse_json(wrapped)
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "long") == checksum
    body = F.when(is_single_value, F.try_variant_get(output_col, "$[0]", "variant"))
    return df.withColumn(output_col, _evaluate_once(parsed)).withColumn(
        output_col, _evaluate_once(body)
    )


def decode_json_string(text: Column) -> Column:
    """Decode `text` if it is exactly one JSON string, otherwise return null."""
    is_string = text.rlike(_SINGLE_STRING_PATTERN) & F.is_valid_utf8(text)
    return F.when(is_string, get_string_field(F.try_parse_json(text)))


def get_variant_field(variant: Column | str, *path: str) -> Column:
    """Return a possibly nested field as a VARIANT. Only a missing field yields SQL null."""
    return F.try_variant_get(variant, _build_json_path(*path), "variant")


def get_string_field(variant: Column | str, *path: str) -> Column:
    """Return a field's value if it is a JSON string, otherwise null."""
    # Any value can be cast to string, but only a string can be cast to binary.
    return F.try_variant_get(variant, _build_json_path(*path), "binary").cast("string")


def get_integer_field(variant: Column | str, *path: str) -> Column:
    """Return a field's value if it is a JSON integer, otherwise null."""
    return _cast_if_type_matches(get_variant_field(variant, *path), "BIGINT")


def to_ascii_json_object(**fields: Column) -> Column:
    """Serialize columns of any type to an ASCII-only JSON object. SQL null becomes `null`."""
    options = {"writeNonAsciiCharacterAsCodePoint": "true", "ignoreNullFields": "false"}
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())), options
    )


def wrap_in_json_object(name: str, json_text: Column) -> Column:
    """Build a single-field JSON object from a value given as compact JSON or SQL null."""
    prefix = F.lit("{" + json.dumps(name) + ":")
    return F.concat(prefix, F.coalesce(json_text, F.lit("null")), F.lit("}"))


def merge_json_objects(*objects: Column) -> Column:
    """Merge the fields of compact, non-empty JSON objects, skipping null inputs."""
    # Compact JSON never contains a newline, so it is a safe delimiter between objects.
    return F.replace(F.concat_ws("\n", *objects), F.lit("}\n{"), F.lit(","))


def serialize_column(field: StructField) -> Column:
    """Serialize a column to text. Strings are unchanged; other types are wrapped in JSON."""
    if isinstance(field.dataType, StringType):
        return F.col(field.name)
    options = {
        "timestampFormat": ISO_PATTERN + "XXX",
        "timestampNTZFormat": ISO_PATTERN,
    }
    return F.to_json(F.array(field.name), options)


def deserialize_column(text: Column, field: StructField) -> Column:
    """Deserialize the output of `serialize_column` back to the field's data type."""
    if isinstance(field.dataType, StringType):
        return text
    return F.get(F.from_json(text, ArrayType(field.dataType)), 0)


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot re-evaluate it."""
    return F.explode(F.array(expr))


def _build_json_path(*names: str) -> str:
    return "$" + "".join(f"['{name}']" for name in names)


def _cast_if_type_matches(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def _map_non_null(
    text: Column | str, func: Callable[[str], object], return_type: str
) -> Column:
    """Apply a Python function to non-null strings using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [None if t is None else func(t) for t in texts.to_pylist()], arrow_type
        )

    return F.arrow_udf(map_batch, return_type)(text)
