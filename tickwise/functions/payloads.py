"""Expressions that parse and write the JSON carried by responses and messages.

All parsing is done with Spark's JSON functions, so it runs inside the JVM
and is fused into whole-stage code generation with the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.schemas import Feed

# A JSON object read as member name -> member text.  Strings lose their
# quotes, numbers and booleans keep their literal text, JSON null is null.
MEMBER_MAP = "map<string,string>"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Text Spark's JSON reader gives a string column for a number, literal,
# array or object member; only such values need their JSON type checked.
NOT_A_STRING_LOOK = r"^(-?[0-9]|true$|false$|[\[{\"])"

# Numbers outside strings, each with the text before it.  Each match starts where the
# one before ended, so that the pattern never starts inside a string.
NUMBERS = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])')


def ends_as_object(text: Column) -> Column:
    """True when nothing but white space follows the payload's closing brace."""
    return text.rlike(r"\}\s*$")


def is_one_value(text: Column) -> Column:
    """True when the text is one JSON value and nothing else.

    It must be the only element of an array and the only member of an object: what
    closes one of them too early, such as the tail of a cut response, does not fit the other.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    named = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), MEMBER_MAP)
    return F.coalesce((F.size(listed) == 1) & (F.size(named) == 1), F.lit(False))


def is_one_object(text: Column) -> Column:
    """True when the payload is one complete JSON object and nothing else.

    A flat record has one closing brace.  Only where there are more, text may follow
    the object, and that is looked into.
    """
    return ends_as_object(text) & F.when(text.rlike(r"(?s)\}.*\}"), is_one_value(text)).otherwise(True)


def checked_fields(parsed: Column, text: Column, feed: Feed) -> list[Column]:
    """The feed's fields from a ``from_json`` result, with the decoding rules applied.

    A payload that is not one complete JSON object gives null in every
    field.  Spark's JSON reader would keep a number's text in a text field
    and read a quoted "NaN" as NaN; both are checked against the payload,
    lazily, only for values that look that way.
    """
    complete = is_one_object(text)
    fields = []
    for field in feed.record.fields:
        value = parsed.getField(field.name)
        if field.name in feed.text_fields:
            ok = ~value.rlike(NOT_A_STRING_LOOK) | written_as_string(text, field.name)
        elif field.name in feed.double_fields:
            special = F.isnan(value) | (F.abs(value) == float("inf"))
            ok = ~special | ~written_as_string(text, field.name)
        else:
            ok = F.lit(True)
        fields.append(F.when(complete & ok, value).alias(field.name))
    return fields


def decode_record(text: Column, feed: Feed) -> Column:
    """Parse a payload into the feed's typed record struct, permissively.

    A member that is absent, null, of the wrong JSON type or out of range
    for its column is null; the other members are untouched.  Suited to
    reading one or two fields (Spark then parses only those); to decode
    whole records, parse once and use :func:`checked_fields`, as
    ``operators.decode.decode_messages`` does.
    """
    return F.struct(*checked_fields(F.from_json(text, feed.record), text, feed))


def member_map(text: Column) -> Column:
    """The payload's top-level members as a map; null unless it is one JSON object.

    NaN and infinity tokens are accepted, as the feed writes them.
    """
    return F.when(is_one_object(text), F.from_json(text, MEMBER_MAP))


def written_as_string(text: Column, member: str) -> Column:
    """True when the top-level ``member`` is a JSON string."""
    value = F.from_json(text, f"`{member}` variant").getField(member)
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def data_records(body: Column) -> Column:
    """The ``data`` array of a response body as an array of member maps.

    Null when the body is not one complete JSON object holding a ``data`` array:
    it is parsed as the content of an array and as a member of an object, which then must have one element.
    The common case (every element an object) is parsed in a single pass; when
    some element is not an object the body is parsed element by element and
    such elements become null maps.
    """
    def data(element: str) -> Column:
        parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<data: array<{element}>>>")
        return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)).getField("data"))

    named = F.from_json(F.concat(F.lit('{"x":'), body, F.lit("}")), MEMBER_MAP)
    return F.when(ends_as_object(body) & (F.size(named) == 1), F.coalesce(
        data(MEMBER_MAP), F.transform(data("string"), lambda e: F.from_json(e, MEMBER_MAP))))


def quote_numbers(body: Column) -> Column:
    """A JSON text with its numbers as strings, which parsing leaves as they were written."""
    return F.regexp_replace(body, F.lit(NUMBERS), F.lit('$1"$2"'))


def encode_record(fields: list[Column], feed: Feed) -> Column:
    """UTF-8 JSON bytes of one record; null fields are written as JSON null.

    Infinity, which JSON lacks, is written as a number that overflows to it.
    """
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    infinite = f'(?<name>"(?:{"|".join(feed.double_fields)})":)"(?<sign>-?)Infinity"'
    return F.when(text.contains('Infinity"'), F.regexp_replace(text, infinite, "${name}${sign}1e999")).otherwise(text).cast("binary")
