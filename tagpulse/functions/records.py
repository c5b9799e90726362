"""Classifying raw feed lines and reading fields of JSON post records.

A feed line is bytes meant to be UTF-8 JSON.  Each line gets exactly one
outcome, first match wins:

  bad_utf8         bytes are not strict UTF-8 (overlong forms, surrogates,
                   code points above U+10FFFF, stray or cut sequences)
  blank            zero bytes
  bad_json         not exactly one JSON value; white space around it is fine,
                   so a line of spaces or a lone CR is bad_json
  not_object       any other JSON value than an object
  no_text          no top-level key spelled exactly ``text``
  text_not_string  ``text`` is null or not a string
  accepted         everything else; the text may be empty

The JSON test uses Spark's strict parser (``try_parse_json``), which alone
would ignore anything after the first value.  Parsing the line wrapped as
``[line]`` and as ``{"k":line}`` closes that gap: trailing content makes one
of the two wrappers invalid, because a stray ``]`` cannot close an object and
a stray ``}`` cannot close an array, and a second value makes the array
longer than one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcomes that go to the quarantine table; blank and no_text are skipped silently.
REJECT_REASONS = ("bad_utf8", "bad_json", "not_object", "text_not_string")
SKIPPED = ("blank", "no_text")

# JSON white space: space, tab, CR and LF.
JSON_SPACE = " \t\r\n"

# Weekday and month names of feed timestamps such as 'Mon Mar 02 01:23:45 +0000 2026'.
CREATED_AT_PATTERN = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
                      r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                      r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$")
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

NUMERIC_SCHEMAS = ("BIGINT", "DOUBLE", "FLOAT")


def valid_utf8(line: Column) -> Column:
    return F.call_function("is_valid_utf8", line)


def decoded(line: Column) -> Column:
    """The line as a string, or null when its bytes are not strict UTF-8."""
    return F.when(valid_utf8(line), line.cast("string"))


def _parse(text: Column) -> Column:
    return F.call_function("try_parse_json", text)


def _get(v: Column, path: str, type_name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(type_name))


def _schema(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def json_wrappers(value: Column) -> Column:
    """The two parses one line needs: as ``[line]`` (a variant) and whether ``{"k":line}`` parses."""
    return F.struct(_parse(F.concat(F.lit("["), value, F.lit("]"))).alias("as_array"),
                    _parse(F.concat(F.lit('{"k":'), value, F.lit("}"))).isNotNull().alias("member_ok"))


def one_json_value(as_array: Column, member_ok: Column) -> Column:
    """The single JSON value a line holds as a variant; null unless it is exactly one value."""
    first = _get(as_array, "$[0]", "variant")
    one_value = member_ok & first.isNotNull() & _get(as_array, "$[1]", "variant").isNull()
    return F.when(one_value, first)


def outcome(line: Column, value: Column, record: Column) -> Column:
    """The outcome of a line given its decoded ``value`` and parsed ``record``."""
    is_object = F.ltrim(value, F.lit(JSON_SPACE)).startswith("{")
    text_v = _get(record, "$.text", "variant")
    return (F.when(value.isNull(), F.lit("bad_utf8"))
             .when(F.octet_length(line) == 0, F.lit("blank"))
             .when(record.isNull(), F.lit("bad_json"))
             .when(~is_object, F.lit("not_object"))
             .when(text_v.isNull(), F.lit("no_text"))
             .when(_schema(text_v) != F.lit("STRING"), F.lit("text_not_string"))
             .otherwise(F.lit("accepted")))


def text_of(record: Column) -> Column:
    """The top-level text string with JSON escapes decoded."""
    return _get(record, "$.text", "string")


def integer_field(record: Column, path: str) -> Column:
    v = _get(record, path, "variant")
    return F.when(_schema(v) == F.lit("BIGINT"), _get(v, "$", "bigint"))


def string_field(record: Column, path: str) -> Column:
    v = _get(record, path, "variant")
    return F.when(_schema(v) == F.lit("STRING"), _get(v, "$", "string"))


def number_field(record: Column, path: str) -> Column:
    v = _get(record, path, "variant")
    s = _schema(v)
    return F.when(s.isin(*NUMERIC_SCHEMAS) | s.startswith("DECIMAL"), _get(v, "$", "double"))


def created_at(record: Column) -> Column:
    """``created_at`` read as a UTC instant; null if absent or not in feed form."""
    s = string_field(record, "$.created_at")
    return F.when(s.rlike(CREATED_AT_PATTERN),
                  F.call_function("try_to_timestamp", F.substring(s, 5, 1 << 20), F.lit(CREATED_AT_FORMAT)))
