"""Strict JSON decoding and lossless encoding."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, size, struct, to_json, when

from newsloom.functions.evaluation import let

_END_SENTINEL = "newsloom_end_of_document"


def parse_document(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`; return null unless it is exactly one complete value of that type.

    `from_json` alone ignores trailing content and cannot distinguish `{}` from truncated input.
    The input is therefore wrapped in an envelope ending in a sentinel field, which the parser only
    reaches if the value is complete and nothing follows it. Fields of the wrong type become null.

    An unmatched `]` could close the envelope's array and inject a fake sentinel. Input containing
    that character must therefore also parse as a field value, where an unmatched one is an error.
    """
    parsed_envelope = _parse_with_envelope(
        '{"values":[', text, "]", f"values array<{data_type}>, {_END_SENTINEL} boolean"
    )
    is_balanced = (
        ~text.contains("]")
        | _parse_with_envelope('{"skipped":', text, "", f"{_END_SENTINEL} boolean")[
            _END_SENTINEL
        ]
    )

    def extract_single_value(parsed: Column) -> Column:
        return when(
            parsed[_END_SENTINEL] & (size(parsed["values"]) == 1) & is_balanced,
            parsed["values"][0],
        )

    return let(parsed_envelope, extract_single_value)


def _parse_with_envelope(prefix: str, text: Column, suffix: str, schema: str) -> Column:
    envelope = concat(lit(prefix), text, lit(f'{suffix},"{_END_SENTINEL}":true}}'))
    return from_json(
        envelope,
        schema,
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )


def serialize_document(*fields: str) -> Column:
    """Serialize `fields` as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
