"""JSON column functions built on Spark's VARIANT type.

Payloads are stored as JSON text and read schema-on-read.  These helpers give
the text-first semantics the models need, all as JVM-side expressions:

* a member read "as text" is a string's exact content or a number as it is written,
  and NULL when the member is missing, JSON null, an object or an array;
* splitting an array never raises: a non-array gives NULL, which explodes to
  no rows;
* casts are strict (ANSI), so bad text fails the job instead of turning NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of a JSON value, as reported by json_kind.
KINDS = ("array", "object", "string", "number", "boolean", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """Parse JSON text to VARIANT; NULL when the text is NULL or not valid JSON."""
    return F.try_parse_json(_col(text))


#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: Column | str) -> Column:
    """True when the text is valid JSON, False when invalid or NULL.

    Arrays and objects are read part by part, as VARIANT holds 128 MiB at most.
    """
    text = _col(text)
    kind = text_kind(text)
    value = (
        F.when(kind == "array", F.from_json(text, "array<string>", STRICT).isNotNull())
        .when(kind == "object", F.from_json(text, "map<string,string>", STRICT).isNotNull())
        .otherwise(parse(text).isNotNull())
    )
    return F.coalesce(value, F.lit(False))


def text_kind(text: Column | str) -> Column:
    """JSON kind of valid JSON text, read from its first non-blank character.

    Constant-time for any document size; the caller guarantees validity (the
    raw tables promise valid JSON, responses are screened with is_valid_json).
    """
    first = F.regexp_extract(_col(text), r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(first == "[", "array")
        .when(first == "{", "object")
        .when(first == '"', "string")
        .when(first == "n", "null")
        .when(first.isin("t", "f"), "boolean")
        .when(first != "", "number")
    )


def variant_kind(v: Column | str) -> Column:
    """JSON kind of a VARIANT value; NULL for SQL NULL."""
    schema = F.schema_of_variant(_col(v))
    return (
        F.when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.isNotNull(), "number")
    )


def as_text(v: Column | str) -> Column:
    """A VARIANT scalar as text: NULL for JSON null, objects and arrays."""
    v = _col(v)
    schema = F.schema_of_variant(v)
    return F.when(
        ~(schema.startswith("OBJECT") | schema.startswith("ARRAY")),
        F.try_variant_get(v, "$", "string"),
    )


def member(v: Column | str, path: str) -> Column:
    """The value at a JSON path as VARIANT; NULL when missing or not navigable."""
    return F.try_variant_get(_col(v), path, "variant")


def member_text(v: Column | str, key: str) -> Column:
    """Object member ``key`` read as text (see as_text)."""
    return as_text(member(v, f"$.{key}"))


# What stands before a number outside of strings, and the number.
NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(text: Column | str) -> Column:
    """Valid JSON with every number in quotes, so that readers leave it as it is written."""
    return F.regexp_replace(_col(text), NUMBER, '$1"$2"')


def elements(text: Column | str) -> Column:
    """The elements of JSON text that is an array, each as JSON text; NULL for other text.

    Nothing is held as VARIANT, which would limit a page to 128 MiB.
    """
    return F.from_json(_col(text), "array<string>", STRICT)


def root_array(text: Column | str) -> Column:
    """elements, with numbers in quotes (see numbers_as_text)."""
    return elements(numbers_as_text(text))


def members(element: Column | str, keys: Sequence[str]) -> Column:
    """A struct of an object's members in their JSON form, strings without quotes; for member_of."""
    return F.from_json(_col(element), ", ".join(f"`{key}` string" for key in keys), STRICT)


def scalar_text(text: str, value: str, path: str) -> Column:
    """Column ``text``, or NULL where it is an object or array and not a string that looks like one.

    The value is also at ``path`` in the JSON text of column ``value``, which is only read
    where the text begins with a bracket.
    """
    kind = f"schema_of_variant(try_variant_get(try_parse_json({value}), '{path}', 'variant'))"
    return F.expr(
        f"CASE WHEN NOT (startswith({text}, '{{') OR startswith({text}, '[')) THEN {text} "
        f"WHEN {text} IS NOT NULL AND {kind} = 'STRING' THEN {text} END"
    )


def member_of(read: str, key: str, element: str) -> Column:
    """Member ``key`` as text, from the column ``read`` that ``members`` made of ``element``."""
    return scalar_text(f"{read}.{key}", element, f"$.{key}")


def double_encoded_text(text: Column | str) -> Column:
    """The content of JSON text that is a JSON string; NULL for any other kind."""
    return F.try_variant_get(parse(text), "$", "string")


# A decimal or exponent number with no surrounding blanks.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer without fraction.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An ISO-8601 date and time, with or without seconds, fraction and offset.
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)
PATTERNS = {"double": NUMBER_PATTERN, "bigint": INTEGER_PATTERN, "timestamp": INSTANT_PATTERN}


def castable_sql(name: str, type_name: str) -> str:
    if type_name not in PATTERNS:
        return "true"
    return f"({name} IS NULL OR ({name} RLIKE r'{PATTERNS[type_name]}' AND try_cast({name} AS {type_name}) IS NOT NULL))"


def castable(name: str, type_name: str) -> Column:
    """True when the text in column ``name`` passes the strict cast to ``type_name``.

    Doubles accept a decimal or exponent number without surrounding blanks,
    integers need digits only (and must fit 64 bits), instants must be an
    ISO-8601 date and time.  NULL text is castable.
    """
    return F.expr(castable_sql(name, type_name))


def strict_cast(name: str, type_name: str) -> Column:
    """Cast the text in column ``name`` to ``type_name``; text that isn't castable fails the job.

    The column is named several times, so an earlier ``select`` should have made it:
    Spark then works it out once.
    """
    if type_name not in PATTERNS:
        return F.col(name).cast(type_name)
    problem = f"CAST(raise_error(concat('not a {type_name}: ', {name})) AS {type_name})"
    return F.expr(f"CASE WHEN {castable_sql(name, type_name)} THEN try_cast({name} AS {type_name}) ELSE {problem} END")
