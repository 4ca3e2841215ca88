"""Edge rows of the cleaning operators, checked on small frames built here."""

import datetime as dt
import json
import random

import pytest
from pyspark.errors import AnalysisException

from cardledger.functions.lists import is_malformed_list, parse_list
from cardledger.functions.numbers import decimal_text_at_most, truncate_to_long, valid_positive_digits
from cardledger.operators.filters import filter_max_id
from cardledger.operators.lists import parse_lists
from cardledger.operators.text import flatten_newlines, unescape_list_text
from cardledger.plans.cleanse import cleanse_snapshot
from cardledger.jobs.cleaning import card_rows
from cardledger.sinks.serving import EmptyExportError, refresh_jdbc_table
from cardledger.sources import landings

BS = "\\"


def one_column(spark, values, name="c"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_flatten_newlines_edge_rows(spark):
    values = ["a\nb", "a\n\nb", "a\r\nb", "a" + BS + "nb", None]
    df = one_column(spark, values, "text")
    got = [r[0] for r in flatten_newlines(df, ["text"]).collect()]
    assert got == ["a b", "a  b", "a\r b", "a" + BS + "nb", None]
    with_none = [r[0] for r in flatten_newlines(df, ["text"], null_as="None").collect()]
    assert with_none[-1] == "None"
    twice = flatten_newlines(flatten_newlines(df, ["text"]), ["text"]).collect()
    assert twice == flatten_newlines(df, ["text"]).collect()


def test_flatten_newlines_leaves_other_columns(spark):
    df = spark.createDataFrame([("x\ny", "a\nb")], "text string, other string")
    assert flatten_newlines(df, ["text"]).collect()[0] == ("x y", "a\nb")


def test_unescape_list_text_edge_rows(spark):
    escaped = '"[' + BS + '"a' + BS + '",' + BS + '"b' + BS + '"]"'
    accented = '"[' + BS + '"caf' + BS + BS + "u00e9" + BS + '"]"'
    values = [escaped, accented, '["a","b"]', "a, b", None, '"[' + BS + '"Flas']
    df = one_column(spark, values, "keywords")
    got = [r[0] for r in unescape_list_text(df, ["keywords"]).collect()]
    assert got == ['"["a","b"]"', '"["cafu00e9"]"', '["a","b"]', "a, b", None, '"[' + BS + '"Flas']
    again = [r[0] for r in unescape_list_text(unescape_list_text(df, ["keywords"]), ["keywords"]).collect()]
    assert again == got


LIST_CASES = [
    ('"[' + BS + '"a' + BS + '",' + BS + '"b' + BS + '"]"', ["a", "b"]),
    ('"["a","b"]"', ["a", "b"]),
    ('"[' + BS + '"caf' + BS + BS + "u00e9" + BS + '"]"', ["café"]),
    ('["a,b","c"]', ["a,b", "c"]),
    ('["a", "b"]', ["a", "b"]),
    ('["caf\\u00e9"]', ["café"]),
    ('["a\\"q"]', ['a"q']),
    ("a, b", ["a", "b"]),
    ("  a ,b  ", ["a", "b"]),
    ("Flash", ["Flash"]),
    ('"[' + BS + '"a', ['"[' + BS + '"a']),
    ("[oops", ["[oops"]),
    ('[["Golem","Soldier"]', ['[["Golem","Soldier"]']),
    ('["a"] junk', ['["a"] junk']),
    ("['a','b']", ["['a','b']"]),
    ("[]", []),
    ('"[]"', []),
    ("", []),
    (None, []),
    ('["Flash","Flash"]', ["Flash", "Flash"]),
]


@pytest.mark.parametrize("cell,expected", LIST_CASES)
def test_parse_list_forms(spark, cell, expected):
    got = one_column(spark, [cell]).select(parse_list("c")).collect()[0][0]
    assert got == expected


def test_parse_list_matches_python_json(spark):
    # Made-up list cells in every export form, checked against Python's json module.
    elements = [["a"], ["a", "b"], [], ["x y", "Zé"], ["q\"t"], ["back\\slash"], ["tab\there"]]
    cells = []
    for e in elements:
        plain = json.dumps(e, ensure_ascii=False, separators=(",", ":"))
        cells.append((plain, e))
        cells.append((json.dumps(plain), e))
        cells.append((json.dumps(json.dumps(e)), e))
    df = spark.createDataFrame([(c,) for c, _ in cells], "c string")
    got = [r[0] for r in df.select(parse_list("c")).collect()]
    assert got == [e for _, e in cells]


def test_malformed_list_flags(spark):
    values = ['["a"]', '"[' + BS + '"a' + BS + '"]"', "[oops", '"[' + BS + '"Flas', "a, b", "", None, '[["x"]']
    got = [r[0] for r in one_column(spark, values).select(is_malformed_list("c")).collect()]
    assert got == [False, False, True, True, False, False, False, True]


NUMBER_CASES = [
    ("1000", 1000, True), ("1001", 1001, False), ("9", 9, True), ("3.0", 3, True), ("3.9", 3, True),
    ("-1.5", -1, True), ("1000.5", 1000, False), ("3000000000", 3000000000, False), ("abc", None, False),
    ("", None, False), (None, None, False), ("00123", 123, True), ("1000.0", 1000, True), ("-0.5", 0, True),
    (" 3", None, False), ("1e3", None, False), ("n/a", None, False), ("A-123", None, False),
    ("99999999999999999999999999999999999999999", None, False),
]


@pytest.mark.parametrize("text,as_long,exported", NUMBER_CASES)
def test_number_text(spark, text, as_long, exported):
    row = one_column(spark, [text]).select(truncate_to_long("c"), decimal_text_at_most("c", 1000)).collect()[0]
    assert row[0] == as_long
    assert row[1] == exported


def test_filter_max_id_is_a_predicate(spark):
    df = spark.createDataFrame([("9",), ("10",), ("1001",), ("x",), ("9",)], "id string")
    assert sorted(r[0] for r in filter_max_id(df, bound=10).collect()) == ["10", "9", "9"]
    assert filter_max_id(df, bound=None).count() == 5


def test_parse_lists_keeps_other_columns(spark):
    df = spark.createDataFrame([("a, b", "x")], "colors string, other string")
    assert parse_lists(df, ["colors"]).collect()[0] == (["a", "b"], "x")


def test_missing_day_is_an_error(spark, tmp_dir):
    from cardledger.sources.csv import scan_snapshot

    with pytest.raises(AnalysisException):
        scan_snapshot(spark, tmp_dir, "2026-03-05").collect()


def test_search_is_literal(spark):
    from cardledger.operators.lookups import search_name

    df = spark.createDataFrame(
        [("small ring",), ("100% Ring",), ("a_b",), ("axb",), (None,), ("Café",)], "name string"
    )
    names = lambda needle: sorted(r[0] for r in search_name(df, needle).collect())
    assert names("RING") == ["100% Ring", "small ring"]
    assert names("%") == ["100% Ring"]
    assert names("_") == ["a_b"]
    assert names("cafe") == []
    assert names("CAFÉ") == ["Café"]
    assert len(names("")) == 5




def test_parse_list_random_lists_match_python_json(spark):
    # Random made-up list elements with quotes, backslashes, commas, control and non-ASCII characters.
    rnd = random.Random(11)
    alphabet = ['a', 'Z', ' ', ',', '"', '\\', '/', 'é', '—', '\t', '\n', '[', ']', '{', 'u', '0']
    cells, expected = [], []
    for _ in range(300):
        elements = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(rnd.randint(0, 4))]
        plain = json.dumps(elements, ensure_ascii=rnd.random() < 0.5, separators=(",", ":") if rnd.random() < 0.7 else (", ", ": "))
        quoted = '"' + plain + '"'
        for cell, want in ((plain, elements), (json.dumps(plain), elements), (quoted, _quoted_reading(quoted, elements))):
            cells.append(cell)
            expected.append(want)
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_list("c")).collect()]
    mismatches = [(c, g, e) for c, g, e in zip(cells, got, expected) if g != e]
    assert not mismatches, mismatches[:3]


def _quoted_reading(cell: str, elements):
    """A JSON array wrapped in quotes is read as the doubly-encoded form when
    it also is one (the export's own form wins), else as the wrapped array."""
    try:
        inner = json.loads(cell)
        if isinstance(inner, str):
            decoded = json.loads(inner)
            if isinstance(decoded, list) and inner.rstrip().endswith("]"):
                return [x if isinstance(x, str) or x is None else json.dumps(x) for x in decoded]
    except ValueError:
        pass
    return elements


def test_plain_text_splitting_matches_trimmed_split(spark):
    values = ["a,b", " a , b ", "a,,b", ", ", " ", "x , y,z ", "First strike, Ward", ",a,", "tab\t, x"]
    got = [r[0] for r in one_column(spark, values).select(parse_list("c")).collect()]
    assert got == [[part.strip(" ") for part in v.split(",")] for v in values]


def test_jdbc_refresh_refuses_empty_export_before_connecting(spark):
    empty = spark.createDataFrame([], "id string")
    with pytest.raises(EmptyExportError):
        refresh_jdbc_table(empty, "jdbc:unreachable://nowhere", "serving_cards")


def test_latest_landing_join_path_matches_literal_path(spark, sf001, monkeypatch):
    rows = card_rows(spark, sf001)
    literal = sorted(map(repr, landings.latest_landings(rows).collect()))
    monkeypatch.setattr(landings, "MAX_LITERAL_LANDINGS", 2)
    joined = sorted(map(repr, landings.latest_landings(rows).collect()))
    assert joined == literal


def test_cleanse_binds_by_name_whatever_the_column_order(spark, sf001):
    landing = landings.latest_landing(card_rows(spark, sf001), "2026-03-06")
    reordered = landing.select(*reversed(landing.columns))
    assert sorted(map(repr, cleanse_snapshot(reordered, "2026-03-06").collect())) == sorted(
        map(repr, cleanse_snapshot(landing, "2026-03-06").collect())
    )
    with pytest.raises(ValueError, match="rarity"):
        cleanse_snapshot(landing.drop("rarity"), "2026-03-06")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_trailing_line_breaks_are_part_of_a_value(spark, end):
    """Numbers, ids and page values with a line break are no numbers; JSON lists may end with one."""
    rows = spark.createDataFrame([("3" + end, '["a","b"]' + end, '"[\\"a\\",\\"b\\"]"' + end)], "n string, json string, escaped string")
    out = rows.select(
        truncate_to_long("n").alias("number"), decimal_text_at_most("n", 1000).alias("kept"), valid_positive_digits("n").alias("page"),
        parse_list("json").alias("json"), parse_list("escaped").alias("escaped"),
        is_malformed_list("json").alias("bad_json"), is_malformed_list("escaped").alias("bad_escaped"),
    ).first()
    assert tuple(out) == (None, False, False, ["a", "b"], ["a", "b"], False, False)
