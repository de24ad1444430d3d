"""Strict JSON parsing that accepts only a single complete, standards-compliant value.

``from_json`` alone is lenient: it returns partial results for truncated input, ignores anything after the
first value, and coerces numbers and objects to strings in fields declared as strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.columns import evaluate_once

_STANDARD = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def with_strict_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Add a column with ``text`` parsed as ``schema``; null unless it is exactly one valid value of that schema.

    The text is wrapped in an object whose last field, ``seal``, is a checksum of the text. The parser reaches
    that field only if the value ends exactly where the text does.
    """
    wrapped = F.expr("""concat('{"value":', _text, ',"seal":', hash(_text), '}')""")
    parsed = F.from_json(
        wrapped, f"value {schema}, seal INT, damaged STRING", _STANDARD
    )
    value = F.expr(
        "if(_parsed.damaged IS NULL AND _parsed.seal = hash(_text), _parsed.value, NULL)"
    )
    parsed_df = df.withColumn("_text", evaluate_once(text)).withColumn(
        "_parsed", evaluate_once(parsed)
    )
    return parsed_df.withColumn(output_col, value).drop("_text", "_parsed")


def get_string_field(text: Column, parsed: Column, name: str) -> Column:
    """Return field ``name`` of ``parsed`` if it is a JSON string in the source ``text``, otherwise null.

    Only values that could have been coerced from another type incur a second parse to check their type.
    """
    value = parsed[name]
    needs_type_check = value.rlike(r'\A(?:["\[{]|(?:true|false|-?\d[\d.eE+-]*)\z)')
    is_string = (
        F.schema_of_variant(F.from_json(text, f"{name} VARIANT")[name]) == "STRING"
    )
    return F.when(needs_type_check, F.when(is_string, value)).otherwise(value)


def extract_json_objects(text: Column, elements: Column) -> Column:
    """Convert ``elements``, the array in ``text`` parsed as strings, to single-line JSON objects.

    Non-object elements become ``{}``. Parsing strips the quotes from string elements, so element types
    are checked in the rare case where a string may start with a brace.
    """
    needs_type_check = text.contains('"{') | text.contains(r"\u007")
    variants = F.when(
        needs_type_check,
        F.try_variant_get(F.try_parse_json(text), "$", "ARRAY<VARIANT>"),
    )

    def to_json_object(element: Column, variant: Column) -> Column:
        is_object = element.startswith("{") & ~F.schema_of_variant(variant).eqNullSafe(
            "STRING"
        )
        return F.when(is_object, _remove_line_breaks(element)).otherwise("{}")

    return F.zip_with(
        elements, F.coalesce(variants, F.array().cast("ARRAY<VARIANT>")), to_json_object
    )


def _remove_line_breaks(value: Column) -> Column:
    """Remove line breaks, which JSON allows only between tokens. Search first, as replacing is far more expensive."""
    single_line = F.replace(F.replace(value, F.lit("\n")), F.lit("\r"))
    return F.when(value.contains("\n") | value.contains("\r"), single_line).otherwise(
        value
    )
