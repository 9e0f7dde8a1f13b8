"""SQL expression builders for parsing JSON payloads that may not match the expected schema.

A *shape* specifies the fields to extract: a dict for an object, a one-item list for an array, and
``TEXT`` for a leaf. ``read`` parses a payload into structs and arrays of that shape. A missing or
mistyped field becomes null without affecting its siblings; only invalid JSON makes the entire
result null. Keys are case-sensitive.

A leaf is raw text and may contain an object or array where a scalar is expected. Pass it through
``scalar`` or one of the parsers in ``typed_sql`` to get its value.
"""

import json
from collections.abc import Callable, Collection, Iterable

TEXT = "string"
Shape = str | list["Shape"] | dict[str, "Shape"]

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'misfit')"
)

# from_json returns a nested object or array as JSON text, which is ambiguous with a string like "[withheld]".
# To distinguish them, insert a marker after a string's leading bracket, where it would be invalid in JSON.
# The pattern matches an unescaped quote followed by a literal or Unicode-escaped bracket.
_STRING_MARKER = ","
_BRACKET_STRING_PATTERN = r'"[{\[\\](?<!\\".)(?:(?<!\\)|(?<=\\)u00[57][bB])'
_BRACKET_PREFIXES = ('"{', '"[', r"\u005", r"\u007")

_SERIALIZED_DOUBLE_PATTERN = r"^-?\d+\.\d+(?:E-?\d+)?\z"
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'


def quote(text: str) -> str:
    """Quote text as a SQL string literal, escaping dollar signs to prevent ``${...}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def get_struct_field(struct: str, path: str) -> str:
    """Return the struct field at a dotted path."""
    return ".".join([struct, *map(_quote_identifier, path.split("."))])


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, evaluating it once regardless of how often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def shape_from_paths(paths: Iterable[str]) -> Shape:
    """The shape that holds field paths such as ``hourly.time[]`` or ``[].address``."""
    paths = [path for path in paths if path]
    if not paths:
        return TEXT
    if all(path.startswith("[]") for path in paths):
        return [shape_from_paths(path[2:].removeprefix(".") for path in paths)]
    subpaths_by_key: dict[str, list[str]] = {}
    for path in paths:
        key = path.split(".")[0].split("[]")[0]
        subpaths_by_key.setdefault(key, []).append(
            path.removeprefix(key).removeprefix(".")
        )
    return {
        key: shape_from_paths(subpaths) for key, subpaths in subpaths_by_key.items()
    }


def is_json(text: str) -> str:
    """Check that the text is exactly one JSON value of any type, without materializing the value.

    Spark's parsers ignore trailing content, so the text is validated as both an object member and an array element.
    """
    as_member = _parse(
        f"""concat('{{"value":', {text}, ',"ended":true}}')""", "ended boolean"
    )
    well_formed = f"{as_member} <=> named_struct('ended', true, 'misfit', string(NULL))"
    return f"({well_formed} AND json_array_length(concat('[', {text}, ']')) <=> 1)"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a sorted string array from one literal, so the expression tree does not grow with the array."""
    return f"from_json({quote(json.dumps(sorted(values)))}, 'array<string>')"


def may_have_key(text: str, *keys: str) -> str:
    """Build a prefilter, much cheaper than parsing, that is false only if no object contains any of the keys.

    It searches for each key's standard JSON encodings and the Unicode escape prefix of each of its characters.
    """
    search_terms = {
        json.dumps(key, ensure_ascii=escaped)
        for key in keys
        for escaped in (False, True)
    }
    search_terms |= {
        rf"\u{ord(character):04x}"[:5] for key in keys for character in key
    }
    return f"exists({string_array_literal(search_terms)}, spelling -> contains({text}, spelling))"


def quote_numbers(text: str) -> str:
    """Quote every number in a payload to preserve its formatting. The payload must be valid JSON."""
    return f"""regexp_replace({text}, {quote(_STRING_OR_NUMBER_PATTERN)}, {quote('"$1$2"')})"""


def read(text: str, shape: Shape, verbatim: Collection[str] = ()) -> str:
    """Parse a payload into the given shape in one pass, falling back to level-by-level parsing on a mismatch.

    Spark reformats unquoted decimals as doubles (``1.10`` becomes ``1.1``), which can make distinct ids
    collide. List the paths whose original text must be preserved in ``verbatim``. A payload is reparsed
    with its numbers quoted only if one of those values may have been reformatted.
    """
    parsed = parse_strict(text, shape)
    if shape != _top_level_shape(shape):
        parsed = f"coalesce({parsed}, {_parse_by_level(text, shape)})"
    if not verbatim:
        return parsed
    first_pass = _value_if(
        "first_read",
        parsed,
        f"({_may_have_reformatted_numbers('first_read', shape_from_paths(verbatim))}) IS NOT TRUE",
    )
    reparsed = let("quoted", quote_numbers(text), _parse_by_level("quoted", shape))
    return f"coalesce({first_pass}, IF({is_json(text)}, {reparsed}, NULL))"


def parse_strict(text: str, shape: Shape) -> str:
    """Parse a payload into a shape whose leaves may be any SQL type, returning null on any mismatch.

    from_json reports corrupt records only for a root object and ignores trailing content. The text is
    therefore wrapped in a map between two sentinel keys derived from its own hash, which it cannot contain.
    If the parsed map has exactly those keys, the text was a single value, so no second scan is needed.
    """
    sentinel = f"string(xxhash64({text}))"
    wrapped = f"""concat('{{"sealed":{{"', {sentinel}, '":', {_mark_strings(text)}, ',"/', {sentinel}, '":null}}}}')"""
    is_valid = f"parsed.misfit IS NULL AND map_keys(parsed.sealed) = array({sentinel}, '/' || {sentinel})"
    return f"map_values({_value_if('parsed', _parse(wrapped, f'sealed map<string, {_to_ddl(shape)}>'), is_valid)}.sealed)[0]"


def read_with(text: str, reader: Callable[[str], str]) -> str:
    """Pass the root of a valid payload, as a leaf, to a reader built on ``elements`` and ``members``."""
    root = f"btrim({_mark_strings(text)}, ' \\t\\r\\n')"
    return f"IF({is_json(text)}, {let('root', root, reader('root'))}, NULL)"


def elements(leaf: str, of_type: str = "array<string>") -> str:
    """Parse a leaf into an array of leaves, or null if it is not a JSON array."""
    return f"from_json(IF(startswith({leaf}, '['), {leaf}, NULL), {quote(of_type)})"


def members(leaf: str, of_type: str = "map<string, string>") -> str:
    """Parse a leaf into a map from key to leaf, or null if it is not a JSON object.

    The keys are also encoded as leaves, so use ``scalar`` to decode them.
    """
    return f"from_json(IF(startswith({leaf}, '{{'), {leaf}, NULL), {quote(of_type)})"


def is_object(leaf: str) -> str:
    """Check whether a leaf contains a JSON object."""
    return (
        f"(startswith({leaf}, '{{') AND NOT startswith({leaf}, '{{{_STRING_MARKER}'))"
    )


def scalar(leaf: str) -> str:
    """Return a string, number or boolean as unquoted text, or null for a JSON null, object or array."""
    return (
        f"CASE WHEN NOT (startswith({leaf}, '{{') OR startswith({leaf}, '[')) THEN {leaf} "
        f"WHEN substring({leaf}, 2, 1) = '{_STRING_MARKER}' THEN overlay({leaf}, '', 2, 1) END"
    )


def as_leaf(text: str) -> str:
    """Encode a Python string as a leaf, inserting the marker after a leading bracket."""
    return text[0] + _STRING_MARKER + text[1:] if text.startswith(("{", "[")) else text


def _parse(text: str, fields: str) -> str:
    return f"from_json({text}, {quote(f'{fields}, misfit string')}, {_STRICT_OPTIONS})"


def _value_if(name: str, value: str, condition: str) -> str:
    """Bind ``value`` to ``name`` and return it if ``condition`` holds, else null. Avoids the copy ``let`` makes."""
    return f"get(filter(array({value}), {name} -> {condition}), 0)"


def _parse_by_level(text: str, shape: Shape) -> str:
    return _parse_nested(parse_strict(text, _top_level_shape(shape)), shape)


def _may_have_reformatted_numbers(node: str, shape: Shape, depth: int = 0) -> str:
    """Check whether any leaf looks like a number that Spark may have reformatted during parsing."""
    if isinstance(shape, list):
        return f"exists({node}, item{depth} -> {_may_have_reformatted_numbers(f'item{depth}', shape[0], depth + 1)})"
    if isinstance(shape, dict):
        return " OR ".join(
            _may_have_reformatted_numbers(
                get_struct_field(node, key), child_shape, depth
            )
            for key, child_shape in shape.items()
        )
    is_double = (
        f"contains({node}, '.') AND {node} RLIKE {quote(_SERIALIZED_DOUBLE_PATTERN)}"
    )
    return f"{is_double} OR {node} = '0' OR contains({node}, 'Infinity')"


def _mark_strings(text: str) -> str:
    may_need_marker = " OR ".join(
        f"contains({text}, {quote(prefix)})" for prefix in _BRACKET_PREFIXES
    )
    marked = f"regexp_replace({text}, {quote(_BRACKET_STRING_PATTERN)}, {quote(f'$0{_STRING_MARKER}')})"
    return f"IF({may_need_marker}, {marked}, {text})"


def _top_level_shape(shape: Shape) -> Shape:
    """Replace a shape's children with leaves, so it matches any array or any object, respectively."""
    return [TEXT] if isinstance(shape, list) else dict.fromkeys(shape, TEXT)


def _parse_nested(top_level: str, shape: Shape, depth: int = 0) -> str:
    """Recursively parse each top-level leaf independently until the value matches the full shape."""
    if shape == _top_level_shape(shape):
        return top_level
    lambda_var = f"part{depth}"

    def parse_child(leaf: str, child_shape: Shape) -> str:
        if isinstance(child_shape, str):
            return leaf
        parser = elements if isinstance(child_shape, list) else members
        return _parse_nested(
            parser(leaf, _to_ddl(_top_level_shape(child_shape))), child_shape, depth + 1
        )

    if isinstance(shape, list):
        return f"transform({top_level}, {lambda_var} -> {parse_child(lambda_var, shape[0])})"
    fields = ", ".join(
        f"{quote(key)}, {parse_child(f'{lambda_var}.{_quote_identifier(key)}', child_shape)}"
        for key, child_shape in shape.items()
    )
    return let(lambda_var, top_level, f"named_struct({fields})")


def _to_ddl(shape: Shape) -> str:
    if isinstance(shape, list):
        return f"array<{_to_ddl(shape[0])}>"
    if isinstance(shape, dict):
        return f"struct<{', '.join(f'{_quote_identifier(key)}: {_to_ddl(child_shape)}' for key, child_shape in shape.items())}>"
    return shape


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
