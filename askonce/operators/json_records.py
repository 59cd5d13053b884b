"""Strict decoding and encoding of flat JSON records, without leaving the JVM.

``from_json`` alone is too permissive. It ignores unknown fields and trailing text, cannot
distinguish ``"3.7"`` from ``3.7`` and rewrites ``1.50`` as ``1.5``. So one ``regexp_replace`` first
tags every scalar, turning ``"abc"`` into ``":abc"`` and ``1.50`` into ``"1.50:"``, and the record
is parsed inside an array that ends with a sentinel no payload can contain. Spark's parser still
validates the syntax, and returns a map of field names to values with their original type and text.

Most payloads take a fast path. Those with only known fields and correctly typed values go straight
to ``from_json``, at less than half the cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

REASON = "reason"
NULL_RECORD = "null_record"

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_OR_BOOLEAN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false)"
)
# Tagging stops at the first invalid scalar, which the parser then rejects.
_NEXT_SCALAR = rf'\G([^"0-9tf-]*+)(?:{_STRING}|{_NUMBER_OR_BOOLEAN}(?!{_SPACE}:))'
_END_MARKER = '{"end":null}'
# Values that are guaranteed to fit their type and need no unescaping.
_PLAIN_VALUE_PATTERNS = {
    StringType(): r'"[^"\\\x00-\x1f]*+"',
    IntegerType(): "0|-?[1-9][0-9]{0,8}+",
    LongType(): "0|-?[1-9][0-9]{0,17}+",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def decode_json(records: DataFrame, payload_col: str, schema: StructType) -> DataFrame:
    """Decode a binary JSON column, adding the schema's fields and a ``reason`` column.

    A valid payload is UTF-8 text containing exactly one JSON object with no fields outside the
    schema. Duplicate keys take the last value. A string field accepts any scalar as text. An
    integer field accepts a number (truncated toward zero) or a string of digits, if in range.

    ``reason`` is null for valid payloads. Otherwise the decoded fields are undefined and it is the
    first applicable of ``null_record``, ``empty``, ``malformed``, ``not_object``,
    ``unknown_field`` and ``bad_value``.
    """
    if any(field.dataType not in _PLAIN_VALUE_PATTERNS for field in schema):
        raise TypeError(
            f"only string, int and bigint fields can be decoded, not {schema}"
        )
    input_cols = records.columns
    indexed_fields = list(enumerate(schema))
    known_names = F.lit([f":{field.name}" for field in schema])
    text = F.col(payload_col).cast("string")
    fast_parsed = records.withColumn("_plain", _parse_if_plain(text, schema))
    is_plain = F.col("_plain").isNotNull()
    tagged = _with_members(fast_parsed, F.when(~is_plain, text)).select(
        *input_cols,
        "_plain",
        F.array_size(F.array_except("_names", known_names)).alias("_strangers"),
        *[_get_member(field.name).alias(f"_tagged{i}") for i, field in indexed_fields],
    )
    typed = tagged.selectExpr(
        "*",
        *[
            f"{_build_cast_sql(f'_tagged{i}', field)} AS _typed{i}"
            for i, field in indexed_fields
        ],
    )
    cast_failed = " OR ".join(
        f"_tagged{i} IS NOT NULL AND _typed{i} IS NULL" for i, _ in indexed_fields
    )
    reason = (
        F.when(~is_plain & F.col("_strangers").isNull(), _invalid_object_reason(text))
        .when(F.col("_strangers") > 0, "unknown_field")
        .when(F.expr(cast_failed), "bad_value")
    )
    fields = [
        F.expr(f"coalesce(_plain.`{field.name}`, _typed{i}) AS `{field.name}`")
        for i, field in indexed_fields
    ]
    # The generator blocks predicate pushdown, which would reparse the payload for each filter.
    return typed.select(
        *input_cols, F.inline(F.array(F.struct(*fields, reason.alias(REASON))))
    )


def explode_members(records: DataFrame, payload_col: str) -> DataFrame:
    """Return one row per top-level key of each JSON object, with ``field_name`` and ``json_type``.

    Duplicate keys take the last value. Payloads that are not exactly one object produce no rows.
    """
    members = (
        "transform(array_distinct(_names), n -> named_struct('_name', n, '_value', {}))"
    )
    json_type = """CASE WHEN _value IS NULL THEN 'null'
        WHEN startswith(_value, ':') THEN 'string'
        WHEN startswith(_value, '{') THEN 'object'
        WHEN startswith(_value, '[') THEN 'array'
        WHEN _value IN ('true:', 'false:') THEN 'boolean'
        ELSE 'number' END"""
    last_value = "get(_values, int(array_position(_names, n)) - 1)"
    return (
        _with_members(records, F.col(payload_col).cast("string"))
        .select(*records.columns, F.inline(F.expr(members.format(last_value))))
        .withColumns(
            {"field_name": F.expr("substr(_name, 2)"), "json_type": F.expr(json_type)}
        )
        .drop("_name", "_value")
    )


def encode_json(fields: Sequence[str]) -> Column:
    """Serialize the given columns as a compact JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _parse_if_plain(text: Column, schema: StructType) -> Column:
    member_pattern = "|".join(
        rf'"\Q{field.name}\E": ?(?:{_PLAIN_VALUE_PATTERNS[field.dataType]}|null)'
        for field in schema
    )
    object_pattern = (
        rf'\A\{{(?:(?:{member_pattern})(?:, ?(?=")|(?=\}})))*+\}}{_SPACE}\z'
    )
    return F.from_json(
        F.when(F.is_valid_utf8(text) & text.rlike(object_pattern), text), schema
    )


def _with_members(records: DataFrame, text: Column) -> DataFrame:
    """Add tagged ``_names`` and ``_values`` in reverse order; null if not a single JSON object."""
    record_sql = """if(
        _parsed.corrupt IS NULL
            AND array_size(_parsed.items) = 2
            AND map_contains_key(get(_parsed.items, 1), 'end'),
        _parsed.items[0],
        NULL)"""
    return (
        records.withColumn("_parsed", _parse_strict(text, "map<string, string>"))
        .withColumn("_parsed", F.expr(record_sql))
        .withColumn("_names", F.expr("reverse(map_keys(_parsed))"))
        .withColumn("_values", F.expr("reverse(map_values(_parsed))"))
    )


def _parse_strict(text: Column, item_type: str) -> Column:
    tagged = F.regexp_replace(F.try_validate_utf8(text), _NEXT_SCALAR, '$1"$3:$2"')
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(f",{_END_MARKER}]}}"))
    return F.from_json(
        wrapped, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _invalid_object_reason(text: Column) -> Column:
    def is_single_value(parsed: Column) -> Column:
        return parsed["corrupt"].isNull() & (F.get(parsed["items"], 1) == _END_MARKER)

    return (
        F.when(text.isNull() | text.rlike(rf"\A{_SPACE}null{_SPACE}\z"), NULL_RECORD)
        .when(text.rlike(rf"\A{_SPACE}\z"), "empty")
        .when(
            F.exists(F.array(_parse_strict(text, "string")), is_single_value),
            "not_object",
        )
        .otherwise("malformed")
    )


def _get_member(name: str) -> Column:
    return F.get("_values", F.array_position("_names", f":{name}").cast("int") - 1)


def _build_cast_sql(tagged: str, field: StructField) -> str:
    """Build SQL that casts a tagged value to the field's type, returning null on failure."""
    string = f"substr({tagged}, 2)"
    literal = f"substring_index({tagged}, ':', 1)"
    if isinstance(field.dataType, StringType):
        return f"""CASE WHEN startswith({tagged}, ':') THEN {string}
            WHEN endswith({tagged}, ':') THEN {literal} END"""
    return rf"""try_cast(CASE
        WHEN {tagged} RLIKE r'\A(:-?[0-9]++|-?[0-9]++:)\z' THEN btrim({tagged}, ':')
        WHEN {tagged} RLIKE r'\A[0-9-]' THEN {_integer_part_sql(literal)}
        END AS {field.dataType.simpleString()})"""


def _integer_part_sql(number: str) -> str:
    """Build SQL for a JSON number's integer part, using string operations to avoid rounding."""
    digits = "concat(regexp_extract(n, '([0-9]+)'), regexp_extract(n, '[.]([0-9]+)'))"
    exponent = "coalesce(try_cast(regexp_extract(n, '[eE](.+)') AS double), 0)"
    decimal_pos = f"length(regexp_extract(n, '([0-9]+)')) + {exponent}"
    # Twenty more digits overflow every integer type, so larger exponents need not be expanded.
    num_digits = f"int(greatest(0, least({decimal_pos}, length(n) + 20)))"
    integer_part = (
        f"concat(if(startswith(n, '-'), '-0', '0'), rpad({digits}, {num_digits}, '0'))"
    )
    return f"transform(array({number}), n -> {integer_part})[0]"
