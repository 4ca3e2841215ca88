"""Suggestions, text search, shop links and card demand on made-up cards."""

import random

import pytest

from cardledger.operators import browse, demand, rules_search, spelling
from cardledger.operators.requests import ARTIST_ROUTE, ID_ROUTE, NAME_ROUTE


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_comparing_all(spark):
    dice = random.Random(7)
    names = ["Élan", "élan", "a", "", "ab", "Ring of Æther", "Ring of Ether", "ring of ether ", None]
    names += ["".join(dice.choices("abé ", k=dice.randrange(12))) for _ in range(80)]
    searches = ["", "x", "ring of eter", "ring of the sea", "ÉLAN", "a\U0001f600"] + ["".join(dice.choices("abé ", k=dice.randrange(12))) for _ in range(60)]
    frames = spark.createDataFrame([(s,) for s in searches * 2], "search_text string"), spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.search_text: (r.distance, r.suggestions) for r in spelling.nearest_names(*frames).collect()}
    want = {}
    for search in searches:
        distances = {n: edits(search.lower(), n.lower()) for n in names if n is not None}
        least = min(distances.values())
        want[search] = (least, sorted(n for n, d in distances.items() if d == least)) if least <= 2 else (None, [])
    assert got == want


def test_a_letter_left_out(spark):
    names = spark.createDataFrame([("Ring",), ("ring",), ("Élan Vital",), ("abc",), (None,)], "name string")
    assert sorted(r.search_text for r in spelling.misspelled(names).collect()) == ["rig", "éln vital"]


def test_shop_links_of_odd_cells(spark):
    # Invented cells: only members of a single JSON object whose value is text are links.
    cells = [
        '{"a": "x", "b": 5, "c": null, "d": "", "e": {"f": "y"}, " G": "\\u00e9 "}', '{"a": "x"} y', '{"a": "x"}, {"b": "x"}', '["a"]', '"a"', "{", "", None, "{}",
    ]
    rows = [(f"u{i}", "n", cell) for i, cell in enumerate(cells)] * 2
    found = browse.shop_links(spark.createDataFrame(rows, "uuid string, name string, purchaseUrls string")).collect()
    assert sorted(tuple(r) for r in found) == [("u0", " G", "n", "é "), ("u0", "a", "n", "x")]


def test_text_search_without_matches_or_words(spark):
    cards = spark.createDataFrame([("n", "Draw, DRAW a card."), ("n", None), ("m", "")], "name string, text string")
    assert rules_search.rank_texts(cards, "?!").collect() == []
    assert rules_search.rank_texts(cards, "flying").collect() == []
    once, twice = (rules_search.rank_texts(cards, q).first()["score"] for q in ("draw", "Draw draw!"))
    assert once == pytest.approx(twice) and once > 0
    assert rules_search.rank_texts(cards.limit(0), "draw").collect() == []


def test_demand_of_many_clients(spark):
    cards = spark.createDataFrame(
        [("u1", "1", None, " Ring", "Ann Moss"), ("u2", "2000", None, "Ring", "Anna Moss"), ("u3", "3", None, "Élan", None)],
        "uuid string, id string, multiverseId string, name string, artist string",
    )
    asked = [(NAME_ROUTE, "rin", f"c{i}") for i in range(150)] + [(ARTIST_ROUTE, "ANN", f"c{i}") for i in range(100, 200)]
    asked += [(ID_ROUTE, "2000", "c0"), (ID_ROUTE, "1", None), (ID_ROUTE, "9", "c999"), (NAME_ROUTE, None, "c998"), (NAME_ROUTE, "rin", "c7")]
    rows = [(i, route, arg, None, None, client) for i, (route, arg, client) in enumerate(asked)]
    requests = spark.createDataFrame(rows, "request_id bigint, route string, arg string, page string, page_size string, client_id string")
    found = demand.card_demand(requests, cards)
    assert sorted(tuple(r) for r in found.collect()) == [("Ring", 2, 251, 200, 2, 1), ("Élan", 0, 0, 0, 1, 1)]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_shortened_forms_are_sent_to_no_process_whole(spark):
    names = spark.createDataFrame([("Ring",), ("Rung",)], "name string")
    near = spelling.nearest_names(spelling.misspelled(names), names)
    assert {r.search_text: (r.distance, r.suggestions) for r in near.collect()} == {"rig": (1, ["Ring"]), "rug": (1, ["Rung"])}
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().executedPlan().toString()
