"""Decoding of rating-message payloads and of Python-literal object lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructType

from cinelytics.schemas import EVENT_PAYLOAD_TEXT, META

# Options for lists written as Python literals: single-quoted strings and
# backslash escapes such as \' must parse.
_LITERAL_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}

_OBJECT_LIST = ArrayType(MapType(StringType(), StringType()))

# A payload is read inside an object of our own. Its closing field is only reached
# if the value is one complete object, with nothing after it.
_WRAPPED = StructType().add("payload", EVENT_PAYLOAD_TEXT).add("closed", IntegerType())

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_double(text: Column) -> Column:
    """Double from a number in decimal digits; NaN, infinity, hexadecimal and
    other text give null."""
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def to_bigint(text: Column) -> Column:
    """Bigint from a number written as text, dropping any fraction
    (``30000000.0`` and ``3.0E7`` give 30000000); out of range gives null."""
    exact = F.when(text.rlike(_DECIMAL), text.try_cast("decimal(38,18)"))
    return F.when(exact >= 0, F.floor(exact)).otherwise(F.ceil(exact)).try_cast("bigint")


def parse_payload(value: Column | str) -> Column:
    """The message value parsed with every field as text (a struct); null unless
    it is one complete JSON object."""
    col = F.col(value) if isinstance(value, str) else value
    wrapped = F.concat(F.lit('{"payload":'), col.cast("string"), F.lit(',"closed":1}'))
    parsed = F.from_json(wrapped, _WRAPPED, {"allowSingleQuotes": "false"})
    return F.get(F.filter(F.array(parsed), lambda p: p["closed"] == 1), 0)["payload"]


_PAYLOAD_TYPES = {f.name: f.dataType.simpleString() for f in META.fields} | {"user_id": "string", "rating": "double"}


def typed_payload_field(parsed: Column, name: str) -> Column:
    """One typed payload column from a :func:`parse_payload` struct."""
    text = parsed.getField(name)
    type_name = _PAYLOAD_TYPES[name]
    if type_name == "double":
        typed = to_double(text)
    elif type_name == "bigint":
        typed = to_bigint(text)
    else:
        typed = text
    return typed.alias(name)


def typed_payload_fields(parsed: Column) -> list[Column]:
    """The 16 typed payload columns from a :func:`parse_payload` struct."""
    return [typed_payload_field(parsed, name) for name in _PAYLOAD_TYPES]


def decode_payload(value: Column | str) -> list[Column]:
    """The 16 typed payload columns of a rating message.

    The JSON is parsed with every field as text, so a field written as a number,
    a numeric string, a float or NaN never nulls its neighbours. A value that is
    null or not a complete JSON object gives nulls in every column.
    """
    return typed_payload_fields(parse_payload(value))


def parse_object_list(text: Column | str) -> Column:
    """Parse a list of objects written with single or double quotes, such as
    ``[{'id': 101, 'name': 'Action'}]``, into ``array<map<string,string>>``.

    Unreadable text gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, _OBJECT_LIST, _LITERAL_OPTIONS)
