"""Strict JSON Lines parsing. ``line_col`` is always the name of a string column.

On its own, ``from_json`` ignores anything after the first value, reports type mismatches like
syntax errors, reformats values read as strings (1.50 becomes 1.5), and rejects deep nesting and
long numbers. Each line is therefore parsed inside an envelope that detects trailing text. This
single typed parse is the fast path and handles nearly all lines. The rest fall back to a tokenizer
that extracts members verbatim, with no depth or length limit.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MAP_TYPE = "map<string, string>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unreadable')"
)
_UNLIMITED_STRING_OPTIONS = f"map('maxStringLen', '{2**31 - 1}')"
# from_json may reformat decimals, arrays, objects, overflowing numbers and negative zero.
_MAYBE_REFORMATTED_PATTERN = r'(?m)[.\[{"]|^0$'

# JSON tokens, as defined by RFC 8259.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = rf"{_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null"
# An item is a scalar or opening bracket with an optional key, or a closing bracket. The pattern
# also validates commas. It captures the colon, the opening bracket and the closing bracket.
_KEY = rf"(?:{_STRING}{_WHITESPACE}(:){_WHITESPACE})?+"
_VALUE_END = rf"{_WHITESPACE}(?:,(?!{_WHITESPACE}(?:[\]}}]|\z))|(?=[\]}}]|\z))"
_ITEM = rf"{_WHITESPACE}(?:{_KEY}(?:([\[{{])|(?:{_SCALAR}){_VALUE_END})|([\]}}]){_VALUE_END})"


def is_json_object(line_col: str) -> Column:
    """Check whether the line is exactly one JSON object, without decoding its values."""
    parsed = _parse_single_object(line_col, _struct_type_with_sentinel([]))
    return F.expr(
        f"if({parsed} IS NULL, {_find_member_starts(line_col)} IS NOT NULL, true)"
    )


def extract_object_values(line_col: str, field_types: Mapping[str, str]) -> Column:
    """Extract the keys in ``field_types`` into a struct, each with its given SQL type.

    The result is null unless ``is_json_object`` is true. Fields are named by position, since keys
    may differ only in case. A string field holds JSON strings decoded and other values verbatim. A
    numeric field is null unless the value is a JSON number that fits the type. Missing keys and
    JSON nulls yield null; duplicate keys resolve to the last value.
    """
    indexed_types = list(enumerate(field_types.values()))
    result_type = _struct_type_with_sentinel(indexed_types)
    typed = f"cast({_parse_single_object(line_col, _struct_type_with_sentinel(field_types.items()))} AS {result_type})"
    string_fields = "".join(
        f", typed.`{index}`"
        for index, sql_type in indexed_types
        if sql_type == "string"
    )
    fast_path = f"if(concat_ws(char(10){string_fields}) RLIKE r'{_MAYBE_REFORMATTED_PATTERN}', NULL, typed)"

    # array_position returns 0 for a missing key, which gives an out-of-bounds index.
    key_index = "int(array_position(members.keys, wanted)) - 1"
    value = f"get(if(kind = 'string', members.texts, members.written), {key_index})"
    arrays = (
        f"array({_quote_keys(field_types)}), array({_quote_keys(field_types.values())})"
    )
    values = _let(
        "members",
        _parse_members(line_col),
        f"zip_with({arrays}, (wanted, kind) -> {value})",
    )
    fields = ", ".join(
        f"try_cast(found[{index}] AS {sql_type})" for index, sql_type in indexed_types
    )
    fallback = _let("found", values, f"cast(struct({fields}, NULL) AS {result_type})")
    return F.expr(f"coalesce({_let('typed', typed, fast_path)}, {fallback})")


def extract_extra_members(line_col: str, known_keys: Iterable[str]) -> Column:
    """Return a map of the members not in ``known_keys``: strings decoded, other values verbatim."""
    is_extra = f"entry -> entry.key NOT IN ({_quote_keys(known_keys)})"
    parsed = f"filter(reverse(map_entries(from_json({line_col}, '{_STRING_MAP_TYPE}'))), {is_extra})"
    fast_path = f"if(concat_ws(char(10), parsed.value) RLIKE r'{_MAYBE_REFORMATTED_PATTERN}', NULL, parsed)"
    entries = "zip_with(members.keys, members.texts, (k, v) -> named_struct('key', k, 'value', v))"
    fallback = _let(
        "members", _parse_members(line_col), f"filter({entries}, {is_extra})"
    )
    reversed_entries = f"coalesce({_let('parsed', parsed, fast_path)}, {fallback})"
    deduplicated = "filter(backwards, (entry, i) -> array_position(backwards.key, entry.key) = i + 1)"
    return F.expr(
        _let("backwards", reversed_entries, f"map_from_entries({deduplicated})")
    )


def extract_object_keys(line_col: str) -> Column:
    """Return the object's distinct keys."""
    fallback = _let("members", _parse_members(line_col), "members.keys")
    return F.expr(f"array_distinct(coalesce(json_object_keys({line_col}), {fallback}))")


def member_count_upper_bound(line_col: str) -> Column:
    """Count colons to get an upper bound on the object's member count without parsing."""
    return F.expr(f"octet_length({line_col}) - octet_length(replace({line_col}, ':'))")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once as ``name`` in ``body``; null if ``value`` is."""
    return f"transform(array({value}), {name} -> if({name} IS NULL, NULL, {body}))[0]"


def _quote_keys(keys: Iterable[str]) -> str:
    return ", ".join(f"'{key}'" for key in keys)


def _struct_type_with_sentinel(fields: Iterable[tuple[str | int, str]]) -> str:
    fields_ddl = "".join(f"`{name}` {sql_type}, " for name, sql_type in fields)
    return f"struct<{fields_ddl}_seal string>"


def _parse_single_object(line_col: str, schema: str) -> str:
    """Build SQL that parses the line as ``schema``; null unless it is one matching JSON object.

    The line is parsed as the first of two array elements, so trailing text is a syntax error. The
    second is a sentinel whose ``_seal`` is the line's hash, so text in the line can't spoof it.
    """
    line_hash = f"string(xxhash64({line_col}))"
    envelope = (
        f"""concat('{{"pair":[', {line_col}, ',{{"_seal":"', {line_hash}, '"}}]}}')"""
    )
    parsed = f"from_json({envelope}, 'pair array<{schema}>, unreadable string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"frame.unreadable IS NULL AND get(frame.pair, 1)['_seal'] = {line_hash}"
    return _let("frame", parsed, f"if({is_valid}, get(frame.pair, 0), NULL)")


def _find_member_starts(line_col: str) -> str:
    """Build SQL for the 0-based indexes of the items that start a member or close the object.

    The result is null if the line isn't one object. Items are reduced to their structural tokens,
    such as ``:[``, and folded over a stack of open brackets.
    """
    delimited_tokens = (
        f"substring(regexp_replace({line_col}, r'{_ITEM}', ';$1$2$3'), 2)"
    )
    tokens = rf"if({line_col} RLIKE r'\A(?:{_ITEM})++\z', split({delimited_tokens}, ';'), NULL)"
    next_stack = """CASE
        WHEN seen.open = '' THEN if(seen.items = 0 AND shape = '{', shape, NULL)
        WHEN shape IN ('}', ']')
            THEN if(startswith(seen.open, '{') = (shape = '}'), substring(seen.open, 2), NULL)
        WHEN startswith(seen.open, '{') = startswith(shape, ':') THEN ltrim(':', shape) || seen.open
        END"""
    next_starts = (
        "if(seen.open = '{', array_append(seen.starts, seen.items), seen.starts)"
    )
    return f"""aggregate(
        {tokens},
        struct('' AS open, 0 AS items, cast(array() AS array<int>) AS starts),
        (seen, shape) -> struct({next_stack} AS open, seen.items + 1 AS items, {next_starts} AS starts),
        seen -> if(seen.open = '', seen.starts, NULL))"""


def _parse_members(line_col: str) -> str:
    """Build SQL that parses an object's members into parallel arrays, in reverse order.

    ``keys`` holds the decoded keys, ``written`` the raw values, and ``texts`` the values with
    strings decoded and JSON nulls as SQL nulls. The result is null if the line isn't one object.
    """
    member = "array_join(slice(items, starts[i] + 1, stop - starts[i]), '')"
    member_slices = (
        f"reverse(transform(slice(starts, 2, size(starts)), (stop, i) -> {member}))"
    )
    items = f"regexp_extract_all({line_col}, r'{_ITEM}', 0)"
    raw_members = _let(
        "starts", _find_member_starts(line_col), _let("items", items, member_slices)
    )

    key = f"regexp_extract(source, r'{_STRING}', 0)"
    value = rf"btrim(regexp_replace(source, r'\A{_WHITESPACE}{_KEY}', ''), ' \t\r\n,')"
    value_or_null = "if(value = 'null', NULL, value)"
    decoded = f"""if(startswith(value, '"'), {_decode_strings("value")}[0], {value_or_null})"""
    keys = _decode_strings(f"array_join(transform(sources, source -> {key}), ',')")
    arrays = f"struct({keys} AS keys, raw AS written, transform(raw, value -> {decoded}) AS texts)"
    return _let(
        "sources",
        raw_members,
        _let("raw", f"transform(sources, source -> {value})", arrays),
    )


def _decode_strings(strings: str) -> str:
    """Build SQL that decodes a comma-separated list of JSON strings into an array."""
    return f"from_json('[' || {strings} || ']', 'array<string>', {_UNLIMITED_STRING_OPTIONS})"
