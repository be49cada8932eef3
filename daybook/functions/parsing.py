"""Parse raw JSON payloads into string maps and strictly cast strings to their declared types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.schemas import Field

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required format for each type. Spark's casts alone would also accept padded numbers,
# exponents, partial dates and words such as "yes".
TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(?:\.[0-9]+)?",
    "boolean": r"(?i:true|false|1|0)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
NUMBER_TYPES = ("int", "bigint", "decimal")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BARE_NUMBER = r'"\s*+:\s*+[-0-9]'
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_FRACTION = r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_INNER_OBJECT = rf':\s*+\{{(?:{_JSON_STRING}|[^"{{}}]++)*+\}}'
_UP_TO_NEXT_FRACTION = (
    rf'\G((?:{_JSON_STRING}|[^":]++|{_INNER_OBJECT}|:(?!\s*+{_JSON_FRACTION}))*+:\s*+)'
    rf"({_JSON_FRACTION})"
)


def parse_json_payload(df: DataFrame, payload_col: str) -> DataFrame:
    """Add ``members``: the payload as a string map, or null unless it is exactly one JSON object.

    Unquoted decimals are quoted first, since the parser would lose precision by reading them as
    doubles. The parser also ignores trailing content, so the payload is wrapped in an object that
    ends with its hash (``seal``). That checksum is parsed only if there is no trailing content.
    """
    raw_json = F.col(payload_col)
    checksum = F.xxhash64(payload_col)
    quoted = F.regexp_replace(raw_json, _UP_TO_NEXT_FRACTION, '$1"$2"')
    lossless_json = F.when(raw_json.rlike(_BARE_NUMBER), quoted).otherwise(raw_json)
    wrapped = F.concat(
        F.lit('{"rows":['), lossless_json, F.lit('],"seal":'), checksum, F.lit("}")
    )
    parsed = F.from_json(
        wrapped, "rows array<map<string,string>>, seal bigint", _STRICT_JSON_OPTIONS
    )
    is_single_object = (F.col("seal") == checksum) & (F.size("rows") == 1)
    # Use a generator so that Spark parses once instead of re-parsing in each downstream filter.
    return df.select("*", F.inline_outer(F.array(parsed))).select(
        *df.columns, F.when(is_single_object, F.get("rows", 0)).alias("members")
    )


def has_json_field(members: Column, name: str) -> Column:
    """Check whether the parsed object contains the field, even as an explicit null."""
    return F.map_contains_key(members, name)


def get_json_field(members: Column, name: Column | str) -> Column:
    """Return a field's string value from a parsed object, using the last of any duplicate keys."""
    return F.get(F.map_values(members), last_field_index(members, name))


def last_field_index(members: Column, name: Column | str) -> Column:
    """Return the zero-based index of the field's last occurrence, or the map size if absent."""
    return F.size(members) - F.array_position(
        F.reverse(F.map_keys(members)), name
    ).cast("int")


def cast_to_field_type(text: Column, field: Field) -> Column:
    """Cast the text to the field's type, returning null if it is invalid for the field."""
    if field.type != "string":
        return F.when(_matches_type_pattern(text, field), text.try_cast(field.type))
    return F.when(F.length(text) <= field.length, text) if field.length else text


def cast_error_reason(text: Column, field: Field) -> Column:
    """Return why the cast fails (too_long, overflow or unreadable), or null if it does not."""
    if field.type == "string":
        reason = F.lit("too_long")
    elif _base_type(field) in NUMBER_TYPES:
        reason = F.when(_matches_type_pattern(text, field), "overflow").otherwise(
            "unreadable"
        )
    else:
        reason = F.lit("unreadable")
    return F.when(text.isNotNull() & cast_to_field_type(text, field).isNull(), reason)


def _base_type(field: Field) -> str:
    return field.type.partition("(")[0]


def _matches_type_pattern(text: Column, field: Field) -> Column:
    return text.rlike(rf"\A{TYPE_PATTERNS[_base_type(field)]}\z")
