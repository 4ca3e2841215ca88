"""Answering logged requests: substring counts and answers against brute force."""

import random


from cardledger.jobs.requests import batch_api_lookups, lookup_catalog
from cardledger.operators.requests import answer_requests, invalid_page_requests, unique_requests
from cardledger.operators.search_index import substring_match_counts


def test_substring_counts_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "abé %_"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(60)] + [None, "Ring", "ring"]
    needles = ["", "a", "é", "%", "_", "ab", "zzz", "ring", "a" * 20] + [t[1:4] for t in texts[:20] if t]
    others = ["ab", "ring", None]
    tdf = spark.createDataFrame([("g", t, 1) for t in texts] + [("h", t, 2) for t in others], "group string, text string, weight int")
    ndf = spark.createDataFrame([(g, n) for g in ("g", "h") for n in needles + needles[:3]], "group string, needle string")
    got = {(r["group"], r["needle"]): r["n"] for r in substring_match_counts(tdf, ndf).collect()}
    want = {("g", n): sum(1 for t in texts if t is not None and n in t) for n in needles}
    want.update({("h", n): sum(2 for t in others if t is not None and n in t) for n in needles})
    assert got == want


def test_batch_answers_brute_force(spark, sf001):
    catalog = [r.asDict() for r in lookup_catalog(spark, sf001).collect()]
    answers = {r["request_id"]: r for r in batch_api_lookups(spark, sf001).collect()}
    requests = spark.read.parquet(f"{sf001}/api_requests.parquet").dropDuplicates(["request_id"]).collect()
    assert len(answers) == len(requests)

    def valid(v):
        return v is None or (v.isdigit() and v.isascii() and int(v) >= 1)

    for r in requests:
        got = answers[r["request_id"]]
        route, arg = r["route"], r["arg"]
        if route == "/api/cards":
            if not (valid(r["page"]) and valid(r["page_size"])):
                assert (got["status"], got["n_rows"]) == ("bad_request", None)
                continue
            size = int(r["page_size"]) if r["page_size"] else 100
            n = len(catalog) if r["page"] is None else max(0, min(size, len(catalog) - (int(r["page"]) - 1) * size))
        elif route == "/api/cards/:multiverseId":
            n = sum(1 for c in catalog if c["multiverseId"] == arg)
        elif route == "/api/cards/id/:id":
            n = sum(1 for c in catalog if c["id"] == arg)
        else:
            field = "name" if route.endswith(":name") else "artist"
            n = sum(1 for c in catalog if arg is not None and c[field] is not None and arg.lower() in c[field].lower())
        assert (got["status"], got["n_rows"]) == ("ok", n), r


def test_invalid_pages(spark):
    rows = [(1, "/api/cards", "0", None), (2, "/api/cards", " 3", "10"), (3, "/api/cards", "10000", "1.5"),
            (4, "/api/cards", None, None), (5, "/api/cards", "2", "-2"), (5, "/api/cards", "2", "-2"),
            (6, "/api/cards/id/:id", "abc", None)]
    df = spark.createDataFrame(rows, "request_id long, route string, page string, page_size string")
    got = {r["request_id"]: (r["bad_page"], r["bad_page_size"]) for r in invalid_page_requests(df).collect()}
    assert got == {1: (True, False), 2: (True, False), 3: (False, True), 5: (False, True)}




def test_answer_edge_cases(spark):
    # A made-up catalog of five cards and a made-up request log.
    catalog = spark.createDataFrame(
        [("1", "400", "Ring of Ash", "Ann Lee"), ("2", "400", "Ring of Ash", "Ann Lee"), ("3", None, "Bolt", None),
         ("10", "401", "Ringleader", "Bo & Ann"), ("x", "402", None, "Cy ")],
        "id string, multiverseId string, name string, artist string",
    )
    rows = [
        (1, "/api/cards", None, None, None), (2, "/api/cards", None, "2", "2"), (3, "/api/cards", None, "3", "2"),
        (4, "/api/cards", None, "4", "2"), (5, "/api/cards", None, "0", None), (6, "/api/cards", None, None, " 3"),
        (7, "/api/cards", None, "1" + "0" * 40, None), (8, "/api/cards", None, "1", "1" + "0" * 40),
        (9, "/api/cards/:multiverseId", "400", None, None), (10, "/api/cards/:multiverseId", None, None, None),
        (11, "/api/cards/id/:id", "10", None, None), (12, "/api/cards/id/:id", " 10", None, None),
        (13, "/api/cards/name/:name", "RING", None, None), (14, "/api/cards/name/:name", "", None, None),
        (15, "/api/cards/artist/:artist", "ann", None, None), (16, "/api/cards/artist/:artist", "cy ", None, None),
        (17, "/api/unknown", "x", None, None), (17, "/api/unknown", "x", None, None),
    ]
    requests = spark.createDataFrame(rows, "request_id long, route string, arg string, page string, page_size string")
    got = {r["request_id"]: (r["status"], r["n_rows"]) for r in answer_requests(unique_requests(requests), catalog, 5).collect()}
    assert got == {
        1: ("ok", 5), 2: ("ok", 2), 3: ("ok", 1), 4: ("ok", 0), 5: ("bad_request", None), 6: ("bad_request", None),
        7: ("ok", 0), 8: ("ok", 5), 9: ("ok", 2), 10: ("ok", 0), 11: ("ok", 1), 12: ("ok", 0),
        13: ("ok", 3), 14: ("ok", 4), 15: ("ok", 3), 16: ("ok", 1), 17: ("ok", 0),
    }
