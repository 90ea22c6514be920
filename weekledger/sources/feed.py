"""Parse the JSON payloads of the raw message feed into typed incremental records.

Payloads are parsed as variants, which preserve each field's JSON type: the string "7" is not accepted
as an id, nor the number 7.5 as an amount.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.functions.money import AMOUNT_COLUMNS
from weekledger.functions.parsing import AMOUNT_PATTERN, DATE_PATTERN, strict_cast
from weekledger.sources.tables import FACT_KEY, FACTS

PAYLOAD_FIELDS = (*FACT_KEY, *AMOUNT_COLUMNS)

_FIELD_PATTERNS = {
    "date": f"(?!0000){DATE_PATTERN}",
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_PATTERN),
}

# Spark's parser rejects nesting depths and number lengths above this limit. Shorter payloads cannot exceed it.
_PARSER_LIMIT = 1000
_MAX_DEPTH_PER_PASS = 100
_STRING_OR_BRACKET = r"""("(?:[^"\\]|\\.)*+"?|[][{}])"""


def _prune_payload(payload: Column) -> Column:
    """Prune a payload of any size to ``PAYLOAD_FIELDS`` with Python's parser; return null if malformed.

    Values that are invalid for every field, such as floats and arrays, are replaced with ``false``.
    """

    def parse_json(text: str) -> object:
        return json.loads(
            text,
            parse_int=lambda digits: len(digits) <= 20 and int(digits),
            parse_float=lambda _: False,
            parse_constant=int,
        )

    def parse_nested_json(text: str) -> object:
        """Validate deeply nested values innermost first and replace them with ``[]`` to limit recursion depth."""
        stack, depth = [[]], 0
        for token in re.split(_STRING_OR_BRACKET, text):
            depth += token in ("[", "{")
            if token in ("[", "{") and depth % _MAX_DEPTH_PER_PASS == 0:
                stack.append([])
            stack[-1].append(token)
            if (
                token in ("]", "}")
                and depth % _MAX_DEPTH_PER_PASS == 0
                and len(stack) > 1
            ):
                parse_json("".join(stack.pop()))
                stack[-1].append("[]")
            depth -= token in ("]", "}")
        return parse_json("".join(token for tokens in stack for token in tokens))

    def prune_json(text: str) -> str | None:
        try:
            message = parse_nested_json(text)
        except ValueError:
            return None
        if not isinstance(message, dict):
            return None
        values = {name: message[name] for name in PAYLOAD_FIELDS if name in message}
        return json.dumps(
            {
                name: len(str(value)) < _PARSER_LIMIT and value
                for name, value in values.items()
            }
        )

    @F.arrow_udf("string")
    def prune_json_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [text and prune_json(text) for text in payloads.to_pylist()], pa.string()
        )

    return prune_json_udf(payload)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into typed ``PAYLOAD_FIELDS`` columns, with a rejection ``reason`` if invalid.

    The date and both ids are required. Amounts may be missing or null. Other fields are ignored.
    """
    # Spark's parser ignores anything after the first value. Wrap the payload in an array, followed by
    # its checksum: the checksum is the second element only if the payload is exactly one value.
    framed_expr = (
        "try_parse_json(concat('[', payload, ',', string(xxhash64(payload)), ']'))"
    )
    is_single_value = "try_variant_get(framed, '$[1]', 'bigint') = xxhash64(payload)"
    payload_schema = (
        f"struct<{', '.join(f'{name}: variant' for name in PAYLOAD_FIELDS)}>"
    )
    unparsed_payload = F.expr(
        f"if(members IS NULL AND length(payload) > {_PARSER_LIMIT}, payload, NULL)"
    )
    fallback_fields = F.try_variant_get(
        F.try_parse_json(_prune_payload(unparsed_payload)), "$", payload_schema
    )

    def extract_typed_field(name: str, json_type: str) -> str:
        return f"if(schema_of_variant(members.{name}) = '{json_type}', CAST(members.{name} AS {json_type}), NULL)"

    typed_columns = {
        name: F.expr(extract_typed_field(name, "BIGINT"))
        for name in PAYLOAD_FIELDS
        if name not in _FIELD_PATTERNS
    }
    for name, pattern in _FIELD_PATTERNS.items():
        typed_columns[name] = strict_cast(
            extract_typed_field(name, "STRING"), pattern, FACTS.types[name]
        )

    rejection_rules = {
        "no_payload": "payload IS NULL",
        "not_a_json_object": "members IS NULL",
    }
    rejection_rules |= {f"bad_{name}": f"{name} IS NULL" for name in FACT_KEY}
    rejection_rules |= {
        f"bad_{name}": f"{name} IS NULL AND schema_of_variant(members.{name}) != 'VOID'"
        for name in AMOUNT_COLUMNS
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    return (
        messages.selectExpr("*", f"{framed_expr} AS framed")
        .selectExpr(
            "*",
            f"if({is_single_value}, try_variant_get(framed, '$[0]', '{payload_schema}'), NULL) AS members",
        )
        .withColumn("members", F.coalesce("members", fallback_fields))
        .withColumns(typed_columns)
        .selectExpr(
            *messages.columns, *PAYLOAD_FIELDS, f"CASE {when_clauses} END AS reason"
        )
    )
