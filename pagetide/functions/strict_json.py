"""Strict JSON parsing built on Spark's native parsers.

Those parsers ignore trailing content, so they would accept ``{} and more`` as ``{}``. To detect this,
the text is parsed as the first element of an array whose second element is a checksum of the text.
The checksum ends up in second position only if the text is exactly one complete JSON value.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}

# Matches JSON numbers that Spark may have normalized while parsing them into a string field.
_NORMALIZED_NUMBER_PATTERN = r'\A(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'

# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is valid UTF-8 and exactly one JSON value of any type. Never returns null."""
    return _checksum_matches(_parse_with_checksum(text), text)


def with_parsed_struct(
    df: DataFrame, text: Column, schema: StructType, name: str
) -> DataFrame:
    """Add column ``name`` holding ``text`` parsed as a struct of ``schema``, or null if it is malformed.

    A field is null if it is missing or has a mismatched JSON type; other fields are unaffected.
    String fields accept any other value as its JSON text.
    """
    element_schema = StructType([*schema, StructField("_hash", LongType())])
    envelope_schema = (
        StructType()
        .add("_pair", ArrayType(element_schema))
        .add("_flawed", StringType())
    )
    wrapped = concat(
        lit('{"_pair":['),
        try_validate_utf8(text),
        lit(',{"_hash":'),
        _hash(text),
        lit("}]}"),
    )
    parsed = col(name)
    parsed_ok = parsed["_flawed"].isNull() & (
        get(parsed["_pair"], 1)["_hash"] == xxhash64(text)
    )
    # ``from_json`` marks both malformed JSON and type mismatches as corrupt, so those few records are reparsed.
    is_well_formed = when(parsed_ok, True).otherwise(is_valid_json(text))
    fields = coalesce(get(parsed["_pair"], 0), from_json(lit("{}"), element_schema))
    return df.withColumn(
        name, from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    ).withColumn(name, when(is_well_formed, fields))


def preserve_number_literals(
    df: DataFrame, text: Column, schema: StructType, paths: Mapping[str, str]
) -> DataFrame:
    """Restore the original number literals from ``text`` in the string columns of ``paths``: 1.50, not 1.5.

    Only the few records that may have been normalized are reparsed, with their numbers quoted.
    """
    # Digits, the minus sign and the quote all sort before the colon, so most values skip the regex.
    needs_reparse = {
        name: (col(name) < ":") & col(name).rlike(_NORMALIZED_NUMBER_PATTERN)
        for name in paths
    }
    quoted = from_json(regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'), schema)
    parsed = df.withColumn("_quoted", when(reduce(or_, needs_reparse.values()), quoted))
    restored = {
        name: when(needs_reparse[name], col(f"_quoted.{paths[name]}")).otherwise(
            col(name)
        )
        for name in paths
    }
    return parsed.withColumns(restored).drop("_quoted")


def with_parsed_variant(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name`` holding ``text`` parsed as a schemaless variant, or null if it is malformed."""
    parsed = df.withColumn(name, _parse_with_checksum(text))
    return parsed.withColumn(
        name,
        when(
            _checksum_matches(col(name), text), try_variant_get(name, "$[0]", "variant")
        ),
    )


def get_field_paths(schema: StructType, prefix: str = "") -> list[str]:
    """Return the dotted path of every field in ``schema``, including the struct fields themselves."""
    paths = []
    for field in schema:
        paths.append(prefix + field.name)
        if isinstance(field.dataType, StructType):
            paths += get_field_paths(field.dataType, f"{prefix}{field.name}.")
    return paths


def members(variant: Column, path: str | None = None) -> Column:
    """Return the members of the object at ``path`` (default: the root) as a map, or null for non-objects."""
    return try_variant_get(variant, f"$.{path}" if path else "$", "map<string,variant>")


def json_type(variant: Column) -> Column:
    """Return the JSON type name of a variant: object, array, string, number, boolean or null."""
    spark_type = substring_index(schema_of_variant(variant), "<", 1)
    return (
        when(variant.isNull() | (spark_type == "VOID"), "null")
        .when(
            spark_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), lower(spark_type)
        )
        .otherwise("number")
    )


def to_json_document(value: Column) -> Column:
    """Serialize a struct or array to compact JSON, writing null fields as ``null``."""
    return to_json(value, {"ignoreNullFields": "false"})


def _hash(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _parse_with_checksum(text: Column) -> Column:
    return try_parse_json(
        concat(lit("["), try_validate_utf8(text), lit(","), _hash(text), lit("]"))
    )


def _checksum_matches(pair: Column, text: Column) -> Column:
    return try_variant_get(pair, "$[1]", "bigint").eqNullSafe(xxhash64(text))
