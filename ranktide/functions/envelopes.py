"""The wire format of a message: UTF-8 JSON with the keys ``text`` and ``output_path``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    is_valid_utf8,
    json_array_length,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)

_WRAPPED_ENVELOPE = "envelope struct<text: variant, output_path: variant>, error string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def encode_envelope(text: Column, output_path: Column) -> Column:
    """Serialize a message to bytes. The ``output_path`` key is written even when null, because consumers require it."""
    fields = struct(text.alias("text"), output_path.cast("string").alias("output_path"))
    return to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def decode_envelope(value: Column) -> Column:
    """Deserialize a message into a struct of ``reason``, ``text`` and ``output_path``.

    ``reason`` is null for a valid message. Otherwise it is the first of ``no_value``, ``bad_utf8``,
    ``bad_json`` and ``bad_fields`` that applies, and the other two fields are null.
    """
    json = value.cast("string")
    # Spark's parser ignores trailing content after the first JSON value. To reject it, require the value
    # to parse both as an object member and as the only element of an array.
    wrapped = from_json(
        concat(lit('{"envelope":'), json, lit("}")), _WRAPPED_ENVELOPE, _STRICT_JSON
    )
    is_single_value = json_array_length(concat(lit("["), json, lit("]"))).eqNullSafe(1)

    def validate(parsed: Column) -> Column:
        text = parsed["envelope"]["text"]
        path = parsed["envelope"]["output_path"]
        has_valid_types = (schema_of_variant(text) == "STRING") & schema_of_variant(
            path
        ).isin("STRING", "VOID")
        return (
            when(
                parsed["error"].isNotNull() | parsed["envelope"].isNull(),
                _error_result(lit("bad_json")),
            )
            .when(has_valid_types, _success_result(text, path))
            .otherwise(_error_result(lit("bad_fields")))
        )

    # Bind the parsed value through a single-element array so that the JSON is parsed once, not on every use.
    validated = transform(array(wrapped), validate)[0]
    return _validate_utf8(
        value,
        when(is_single_value, validated).otherwise(_error_result(lit("bad_json"))),
    )


def decode_plain_text(value: Column) -> Column:
    """Decode a legacy plain-text message into the same struct as :func:`decode_envelope`."""
    return _validate_utf8(value, _success_result(value, lit(None)))


def _validate_utf8(value: Column, decoded: Column) -> Column:
    return (
        when(value.isNull(), _error_result(lit("no_value")))
        .when(~is_valid_utf8(value.cast("string")), _error_result(lit("bad_utf8")))
        .otherwise(decoded)
    )


def _success_result(text: Column, output_path: Column) -> Column:
    return _result_struct(reason=lit(None), text=text, output_path=output_path)


def _error_result(reason: Column) -> Column:
    return _result_struct(reason=reason, text=lit(None), output_path=lit(None))


def _result_struct(**fields: Column) -> Column:
    return struct(*(value.cast("string").alias(name) for name, value in fields.items()))
