"""Tests for parsing JSON that may not match the expected schema. The malformed payloads are synthetic."""

import contextlib
import json
import random

import pytest
from pyspark.sql import Row

from civicmart.functions import json_sql, typed_sql
from civicmart.functions.json_sql import TEXT, scalar, shape_from_paths
from tests.samples import at, frame


def evaluate(spark, expression, texts):
    """Evaluate a SQL expression on the ``text`` column and return the results keyed by input string."""
    df = frame(spark, "text string", [(text,) for text in texts])
    return dict(df.selectExpr("text", expression).collect())


def test_shape_from_paths_merges_common_prefixes():
    assert shape_from_paths(["a.b[]", "a.c", "d[].e[][]"]) == {
        "a": {"b": [TEXT], "c": TEXT},
        "d": [{"e": [[TEXT]]}],
    }
    assert shape_from_paths(["[].x", "[].y"]) == [{"x": TEXT, "y": TEXT}]


def test_is_json_accepts_only_a_single_strict_json_value(spark):
    valid = [
        "{}",
        " [1, {}] \n",
        "null",
        "-1.5e3",
        '"text"',
        "true",
        '{"a": 1, "a": 2}',
        '{"misfit": 1}',
    ]
    invalid = [
        "",
        " ",
        None,
        '{"a": 1',
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        "{} {}",
        "{}}",
        "<html>",
        '"a\nb"',
        "\ufeff1",
    ]
    injections = ['1, "other": 2', '1, "ended": true}', '{}, "value": {}']
    actual = evaluate(spark, json_sql.is_json("text"), valid + invalid + injections)
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(
        invalid + injections, False
    )


def test_scalars_parse_as_strings_and_containers_as_null(spark):
    cases = {
        '"plain"': "plain",
        '" padded "': " padded ",
        "12": "12",
        "12.0": "12.0",
        "false": "false",
        "null": None,
        '{"x": 1}': None,
        "[]": None,
        '"[withheld]"': "[withheld]",
        '"{,"': "{,",
        '"[u007b"': "[u007b",
        r'"\u005B1]"': "[1]",
        r'"{\"x\":1}"': '{"x":1}',
        r'"{{ and \"[\\"': '{{ and "[\\',
    }
    leaf_expr = f"{json_sql.read('text', {'a': TEXT})}.a"
    actual = evaluate(
        spark, scalar(leaf_expr), [f'{{"a": {text}, "A": "other"}}' for text in cases]
    )
    assert [actual[f'{{"a": {text}, "A": "other"}}'] for text in cases] == list(
        cases.values()
    )


def test_type_mismatch_does_not_affect_sibling_elements(spark):
    text = r'[{"a": {"b": 1}}, 7, null, "{\"a\": {\"b\": 2}}", [{"a": {"b": 3}}], {"a": ""}, {"a": {"b": 4}}]'
    actual = evaluate(
        spark,
        f"{json_sql.read('text', shape_from_paths(['[].a.b']))}.a.b",
        [text, text[:-1], '{"a": {"b": 1}}'],
    )
    assert actual.pop(text) == ["1", None, None, None, None, None, "4"]
    assert set(actual.values()) == {None}


def test_read_matches_python_on_random_documents(spark):
    rng = random.Random(0)

    def generate_value(depth):
        kind = rng.choice(["scalar", "list", "dict", "dict"] if depth else ["scalar"])
        if kind == "list":
            return [generate_value(depth - 1) for _ in range(rng.randrange(4))]
        if kind == "dict":
            return {
                key: generate_value(depth - 1)
                for key in rng.sample(["a", "b", "{", "misfit"], rng.randrange(5))
            }
        return rng.choice(
            [
                None,
                rng.randrange(9),
                "".join(rng.choices('{["\\é😀 ,', k=rng.randrange(4))),
            ]
        )

    def extract_leaves(document):
        items = document.get("a") if isinstance(document, dict) else None
        if not isinstance(items, list):
            return None
        leaves = [item.get("b") if isinstance(item, dict) else None for item in items]
        return [str(leaf) if isinstance(leaf, str | int) else None for leaf in leaves]

    documents = [generate_value(4) for _ in range(300)] + [
        {"a": [{"b": generate_value(1)}, generate_value(2)]} for _ in range(700)
    ]
    expected = {
        json.dumps(document, ensure_ascii=rng.random() < 0.5): extract_leaves(document)
        for document in documents
    }
    leaves_expr = f"{json_sql.read('text', shape_from_paths(['a[].b']))}.a.b"
    assert (
        evaluate(spark, f"transform({leaves_expr}, leaf -> {scalar('leaf')})", expected)
        == expected
    )


def test_validation_matches_python_on_mutated_json(spark):
    valid_json = json.dumps(
        {"a": [{"b": '[x] "y"', "c": [-1.5e-9, None]}, {"b": True}], "d": {}}
    )
    chars = ["", *'{}[]",:\\0. ']
    texts = {
        valid_json[:i] + char + valid_json[i + skip :]
        for i in range(len(valid_json) + 1)
        for char in chars
        for skip in (0, 1)
    }

    def is_valid(text):
        with contextlib.suppress(ValueError):
            return json.loads(text) is not None
        return False

    expected = {text: is_valid(text) for text in texts}
    assert evaluate(spark, json_sql.is_json("text"), texts) == expected
    parsed = evaluate(
        spark, f"{json_sql.read('text', shape_from_paths(['a[].b']))}.a", texts
    )
    assert all(parsed[text] is None for text in texts if not expected[text])


def test_read_rejects_trailing_content(spark):
    payload = '[{"a": "1"}]'
    suffixes = [
        ',"x":1',
        ',"x":null',
        f",{payload}",
        "}}",
        '},"x":{"y":1',
        f'}},"sealed":{{"x":{payload}',
        '],"x":[1',
    ]
    actual = evaluate(
        spark,
        f"{json_sql.read('text', shape_from_paths(['[].a']))}.a",
        [payload + suffix for suffix in [" ", *suffixes]],
    )
    assert actual == {payload + " ": ["1"]} | dict.fromkeys(
        payload + suffix for suffix in suffixes
    )


def test_json_encoded_string_is_not_parsed_as_array_or_object(spark):
    json_strings = [
        f"{prefix}{json.dumps(value)}"
        for prefix in ("", " ", "\n")
        for value in ([{"b": 1}], {"b": 1})
    ]
    texts = [
        json.dumps({"a": value}) for text in json_strings for value in (text, [text])
    ]
    actual = evaluate(
        spark, f"{json_sql.read('text', shape_from_paths(['a[].b']))}.a.b", texts
    )
    assert [actual[text] for text in texts] == [None, [None]] * len(json_strings)


def test_verbatim_paths_preserve_number_formatting(spark):
    numbers = [
        "1.10",
        "1.1",
        "101003771845.0",
        "1e3",
        "-0",
        "0",
        "1e999",
        "-1E-999",
        "7",
        str(2**70),
    ]
    shape = shape_from_paths(["a[].id", "a[].other"])
    expected = {
        f'{{"a": [{{"id": {number}, "other": 2.50}}{suffix}]}}': number
        for number in numbers
        for suffix in ("", ", 5")
    }
    assert (
        evaluate(spark, f"{json_sql.read('text', shape, ['a[].id'])}.a[0].id", expected)
        == expected
    )


def test_quote_numbers_preserves_number_formatting(spark):
    text = r'{"a": 1797893100.50, "b": "say \"12\" 1e3", "c": -1E-7}'
    verbatim_expr = json_sql.let(
        "quoted",
        json_sql.quote_numbers("text"),
        json_sql.read("quoted", shape_from_paths("abc")),
    )
    assert evaluate(spark, verbatim_expr, [text]) == {
        text: Row(a="1797893100.50", b='say "12" 1e3', c="-1E-7")
    }


def test_may_have_key_detects_literal_and_unicode_escaped_keys(spark):
    texts = ['{"entity": 1}', r'{"\u0065ntity": 1}', '{"Entities": 1}']
    actual = evaluate(spark, json_sql.may_have_key("text", "entity"), texts)
    assert [actual[text] for text in texts] == [True, True, False]


def test_quote_round_trips_special_characters(spark):
    text = "it's \\ ${spark.master} \n"
    assert spark.sql(f"SELECT {json_sql.quote(text)}").first()[0] == text


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            typed_sql.integer,
            {"-7": -7, "007": 7},
            ["1.5", "12.0", "1e3", "", "late", "true", str(2**63)],
        ),
        (
            typed_sql.number,
            {"-1.5": -1.5, ".5": 0.5, "1.0E-4": 1e-4},
            ["NaN", "Infinity", "12f", "0x1p3", "1,5", ""],
        ),
        (
            typed_sql.epoch_time,
            {"0": at("1970-01-01"), "-1": at("1969-12-31 23:59:59")},
            ["1.5", str(2**62)],
        ),
        (
            typed_sql.minute_time,
            {"2024-02-29T23:59": at("2024-02-29 23:59")},
            [
                "2023-02-29T00:00",
                "2024-03-04T24:00",
                "2024-03-04 10:00",
                "2024-03-04T10:00Z",
                "2024-03-04T10:00\n",
            ],
        ),
        (
            typed_sql.second_time,
            {
                "2024-03-04T10:00:01": at("10:00:01"),
                "2024-03-04T10:00:01.250": at("10:00:01.250"),
            },
            [
                "2024-03-04",
                "2024-03-04T10:00:01.250Z",
                "2024-03-04T10:00:61",
                "2024-03-04T10:00:01.123456",
            ],
        ),
    ],
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    spark, parse, readable, unreadable
):
    assert evaluate(
        spark, parse("text"), [*readable, *unreadable]
    ) == readable | dict.fromkeys(unreadable)
