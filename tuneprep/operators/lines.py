"""Validate the raw lines of JSON Lines dataset files.

The fast path parses each line once in the JVM and accepts the clearly valid ones. That parser rejects duplicate keys
and limits number, key and string lengths and nesting depth, so other lines fall back to a strict parser with no limits.
"""

from __future__ import annotations

import json
import re
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tuneprep.functions.batches import batch_udf
from tuneprep.functions.sql import with_formulas
from tuneprep.settings import SPLITS

OK = "ok"

_FIELDS = ("instruction", "output")
_PAIR_TYPE = pa.struct({name: pa.string() for name in _FIELDS})

_SPLIT = f"nullif(regexp_extract(substring_index(file_path, '/', -1), '^({'|'.join(SPLITS)})-'), '')"

# Spark stops after the first JSON value and ignores trailing content. To detect it, wrap the line and its checksum
# in a two-element array: the line is a single JSON value only if the checksum is parsed as the second element.
_PARSED = "try_parse_json(concat('[', line, ',', string(xxhash64(line)), ']'))"
_ACCEPTED = """
    try_variant_get(_parsed, '$[1]', 'long') <=> xxhash64(line) AND instruction IS NOT NULL AND output IS NOT NULL"""

_STATUS = f"""
    CASE WHEN split IS NULL THEN 'unknown_split'
         WHEN _accepted THEN '{OK}'
         WHEN line IS NULL OR NOT line RLIKE '[^ \t\r\n]' THEN 'blank'
         WHEN _strict IS NULL THEN 'malformed'
         WHEN _strict.instruction IS NULL OR _strict.output IS NULL THEN 'bad_field'
         ELSE '{OK}' END"""

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``split`` and ``status``, plus ``instruction`` and ``output`` for valid lines.

    The split comes from the file name prefix. The status is the first match among ``unknown_split``,
    ``blank``, ``malformed`` (not exactly one strict JSON object), ``bad_field`` (a required field is missing or not a
    JSON string) and ``ok``. Lines are never rejected for their size.
    """
    strict_parse_udf = batch_udf("instruction string, output string")(
        _parse_pairs_strict
    )
    field_exprs = {
        name: f"CASE WHEN status = '{OK}' THEN if(_accepted, {name}, _strict.{name}) END"
        for name in _FIELDS
    }
    return (
        with_formulas(lines, split=_SPLIT, _parsed=_PARSED)
        .transform(with_formulas, **{name: _string_field(name) for name in _FIELDS})
        .transform(with_formulas, _accepted=_ACCEPTED)
        .withColumn(
            "_strict",
            strict_parse_udf(expr("if(_accepted, NULL, try_validate_utf8(line))")),
        )
        .transform(with_formulas, status=_STATUS)
        .transform(with_formulas, **field_exprs)
        .drop("_parsed", "_accepted", "_strict")
    )


def _string_field(name: str) -> str:
    value = f"try_variant_get(_parsed, '$[0].{name}')"
    return f"if(schema_of_variant({value}) = 'STRING', variant_get({value}, '$', 'string'), NULL)"


def _parse_pairs_strict(lines: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_pair_strict(line) if line else None for line in lines.to_pylist()],
        _PAIR_TYPE,
    )


def _parse_pair_strict(line: str) -> dict[str, bytes] | None:
    """Return the pair's string-valued fields, or None if the line is not a single JSON object."""
    try:
        try:
            value = _parse_json_strict(line)
        except RecursionError:
            value = _parse_json_strict(_collapse_nested_json(line))
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    return {
        name: value[name].encode(errors="replace")
        for name in _FIELDS
        if isinstance(value.get(name), str)
    }


def _parse_json_strict(text: str) -> object:
    """Parse strict JSON. Numbers are validated but not converted, since converting a very long one raises an error."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text, parse_int=len, parse_float=len, parse_constant=reject_constant
    )


def _collapse_nested_json(line: str) -> str:
    """Validate each nested array or object, innermost first, and replace it with an empty array."""
    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.split(line):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            _parse_json_strict("".join(stack.pop()))
            stack[-1].append("[]")
    if len(stack) > 2:
        raise ValueError("a nested value is never closed")
    return "".join(chain.from_iterable(stack))
