"""Spark SQL expressions for strict parsing of untyped text.

Spark's built-in casts are lenient: they trim whitespace, truncate ``3.7`` to ``3`` and accept ``2025`` as a date. Its
JSON parser ignores content after the first value and reformats numbers. These expressions return null instead of
coercing malformed input.
"""

from __future__ import annotations

from product_signals.functions.expressions import array_literal, finite_or_null

# Accepted boolean strings (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

STRING_TAG = "s"

_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Captures everything up to the next numeric JSON value, then the number. Possessive quantifiers prevent backtracking.
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_text(text: str, data_type: str) -> str:
    """Parse the text as ``data_type``, returning null unless it is an exact representation of that type."""
    match data_type:
        case "string":
            return text
        case "double":
            return f"IF({_matches(text, _NUMBER_PATTERN)}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
        case "bigint":
            return _parse_integer(text)
        case "boolean":
            return f"""CASE WHEN array_contains({array_literal(TRUE_STRINGS)}, lower({text})) THEN true
                            WHEN array_contains({array_literal(FALSE_STRINGS)}, lower({text})) THEN false END"""
        case "date":
            is_iso_date = _matches(text, r"(?!0000)\d{4}-\d\d-\d\d")
            return f"IF({is_iso_date}, try_cast({text} AS date), NULL)"
        case _:
            return f"try_cast({text} AS {data_type})"


def parse_json_object(payload: str) -> str:
    """Parse a JSON object into a map of strings, returning null unless the payload is exactly one object.

    Numbers are quoted before parsing to preserve their original text. The payload is wrapped in an array that ends
    with a sentinel derived from the payload's hash; trailing content prevents the parser from reaching the sentinel.
    """
    sentinel = f"string(xxhash64({payload}))"
    quoted = (
        f"""regexp_replace({payload}, r'{_NEXT_UNQUOTED_NUMBER_PATTERN}', '$1"$2"')"""
    )
    wrapped = f"""concat('[', {quoted}, ',{{"', {sentinel}, '":null}}]')"""
    return f"""transform(
        array(from_json({wrapped}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})),
        items -> IF(size(items) = 2 AND map_contains_key(items[1], {sentinel}), items[0], NULL)
    )[0]"""


def parse_json_array(text: str) -> str:
    """Parse a JSON array into its elements as JSON text, returning null unless the text is exactly one array.

    Every string, including member names, is prefixed with ``STRING_TAG`` so that it cannot be mistaken for an object
    or a number. Trailing content is detected with a sentinel, as in ``parse_json_object``.
    """
    sentinel = f"string(xxhash64({text}))"
    tagged = (
        f"""regexp_replace({text}, r'"({_STRING_PATTERN[1:]})', '"{STRING_TAG}$1')"""
    )
    return f"""transform(
        array(from_json(concat('[', {tagged}, ',["', {sentinel}, '"]]'), 'array<array<string>>', {_STRICT_JSON_OPTIONS})),
        items -> IF(size(items) = 2 AND items[1] = array({sentinel}), items[0], NULL)
    )[0]"""


def parse_element_members(element: str) -> str:
    """Parse a ``parse_json_array`` element into an array of ``key``/``value`` structs; null unless it is an object."""
    return f"IF(startswith({element}, '{{'), map_entries(from_json({element}, 'map<string,string>')), NULL)"


def get_typed_member(members: str, name: str, data_type: str) -> str:
    """Return the value of the last member called ``name`` in the output of ``parse_element_members``.

    The result is null unless the value matches ``data_type``: a JSON string or a finite number, as requested.
    """
    text = f"try_element_at(filter({members}, member -> member.key = '{STRING_TAG}{name}'), -1).value"
    if data_type == "string":
        return f"IF(startswith({text}, '{STRING_TAG}'), substring({text}, 2), NULL)"
    return parse_text(text, data_type)


def is_nested_member(payload: str, position: str, text: str) -> str:
    """Check whether the ``parse_json_object`` member at ``position`` (as in ``element_at``) is an object or an array.

    A string value can look like either, so the few values that start with a bracket are re-parsed as variants to
    check their type.
    """
    member = f"try_element_at(map_values(from_json({payload}, 'map<string,variant>')), {position})"
    return f"(left({text}, 1) IN ('{{', '[') AND NOT schema_of_variant({member}) <=> 'STRING')"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _parse_integer(text: str) -> str:
    """Parse a number as a bigint if its last non-zero digit precedes the decimal point after applying the exponent."""
    required_digits = rf"length(regexp_replace(regexp_replace({text}, r'[eE].*|\D', ''), r'(?<!0)0++\z', ''))"
    integer_digits = rf"length(regexp_extract({text}, r'\d+', 0))"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)', 1) AS double), 0)"
    return f"""CASE
        WHEN {_matches(text, _INTEGER_PATTERN)} THEN try_cast({text} AS bigint)
        WHEN NOT {_matches(text, _NUMBER_PATTERN)} THEN NULL
        WHEN {required_digits} = 0 THEN 0
        WHEN {required_digits} <= {integer_digits} + {exponent}
            THEN try_cast(try_cast({text} AS decimal(20, 0)) AS bigint)
    END"""
