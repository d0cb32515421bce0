"""Serialize JSON objects and parse them strictly, without coercion between JSON types."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, VariantType

from ripplefeed.schemas import BIGINT, TEXT, schema_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}
# Two digits below Spark's maximum decimal precision, which leaves room for doubling and adding.
_MAX_INTEGER_DIGITS = 36


def to_json_payload(*fields: Column | str) -> Column:
    """Serialize the fields in the given order as a compact JSON object, omitting nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def parse_json_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of variants. Return null unless `text` is exactly one JSON object.

    A variant cannot hold an object with duplicate keys, and one such field fails the whole parse. In that case the
    fields are parsed individually, so only the affected field becomes null.
    """
    fields = (
        F.from_json(text, f"`{name}` variant", _STRICT_JSON_OPTIONS)[name].alias(name)
        for name in field_names
    )
    parsed = _parse_single_object(text, field_names, VariantType())
    is_object = _parse_single_object(text, [], TEXT).isNotNull()
    return F.coalesce(
        parsed,
        F.when(is_object, F.struct(*fields, F.xxhash64(text).alias("_end_mark"))),
    )


def parse_json_integers(text: Column, field_names: Sequence[str]) -> Column:
    """Parse like `parse_json_object`, but return JSON integers as high-precision decimals and other values as null.

    An integer with more than 36 digits is replaced by the largest 36-digit integer.
    """
    decimal_type = DecimalType(_MAX_INTEGER_DIGITS, 0)

    def extract_integers(parsed: Column) -> Column:
        def extract_integer(name: str) -> Column:
            digits = parsed["written"][name]
            is_integer = _is_number(parsed["typed"][name]) & digits.rlike("^-?[0-9]+$")
            return F.when(
                is_integer,
                F.coalesce(
                    digits.try_cast(decimal_type),
                    F.lit("9" * _MAX_INTEGER_DIGITS).cast(decimal_type),
                ),
            )

        return F.struct(*(extract_integer(name).alias(name) for name in field_names))

    variants = parse_json_object(text, field_names)
    strings = _parse_single_object(text, field_names, TEXT)
    return F.transform(
        F.array(F.struct(variants.alias("typed"), strings.alias("written"))),
        extract_integers,
    )[0]


def cast_json_field(value: Column, data_type: DataType) -> Column:
    """Cast a field from `parse_json_object` to `data_type`. Return null on a JSON type mismatch or overflow.

    An array containing a null is not a valid numeric array, so the whole result is null.
    """
    actual_type = F.schema_of_variant(value)
    expected_type = data_type.simpleString().upper()
    converted = value.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        is_compatible = _is_number(value)
    elif isinstance(data_type, ArrayType):
        is_compatible = actual_type.isin(expected_type, "ARRAY<VOID>") & F.forall(
            converted, F.isnotnull
        )
    else:
        is_compatible = actual_type == expected_type
    return F.when(is_compatible, converted)


def _is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def _parse_single_object(
    text: Column, field_names: Sequence[str], field_type: DataType
) -> Column:
    """Return the named fields if `text` is exactly one JSON object and they all parse as `field_type`, else null.

    Spark's parser stops after the first value and ignores trailing content. To detect such content, the text is parsed
    as the first of two array elements, and accepted only if the second element is the appended sentinel.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',{"_end_mark":'),
        sentinel.cast(TEXT),
        F.lit("}]}"),
    )
    item_schema = schema_of(**dict.fromkeys(field_names, field_type), _end_mark=BIGINT)
    parsed = F.from_json(
        wrapped,
        schema_of(items=ArrayType(item_schema), damaged=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def extract_first_item(document: Column) -> Column:
        is_valid = document["damaged"].isNull() & (
            F.get(document["items"], 1)["_end_mark"] == sentinel
        )
        return F.when(is_valid, F.get(document["items"], 0))

    # Binding the document to a lambda argument keeps Spark from parsing it once for each use.
    return F.transform(F.array(parsed), extract_first_item)[0]
