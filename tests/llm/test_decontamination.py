import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cardledger.llm import decontamination
from tests.llm.corpus import documents, odd_documents


def edit_distance(item, text):
    """Least distance of ``item`` to any part of ``text``, by the full table."""
    column = list(range(len(item) + 1))
    best = column[-1]
    for c in text:
        above, column[0] = column[0], 0
        for i, p in enumerate(item, 1):
            above, column[i] = column[i], min(column[i] + 1, column[i - 1] + 1, above + (p != c))
        best = min(best, column[-1])
    return best


def word_distance(item, text):
    """Least distance of ``item`` to any run of whole words of ``text``."""
    words = text.split()
    runs = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
    near = [run for run in runs if abs(len(run) - len(item)) <= 1]
    return min((edit_distance(f"##{item}##", f"##{run}##") for run in near), default=len(item))


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_distance_equals_the_full_table(item, text):
    assert decontamination.distance_within(item, text)[0] == edit_distance(item, text)


def test_finds_what_comparing_everything_finds(spark, monkeypatch):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, prose(rng.randint(4, 40))) for i in range(25)] + [(99, "short"), (98, None)]
    rows = []
    for i in range(120):
        text = prose(rng.randint(0, 60))
        if i % 2:
            item = list(rng.choice(items[:25])[1])
            for _ in range(rng.randint(0, 9)):
                item[rng.randrange(len(item))] = rng.choice("xyz ")
            text += " " + "".join(item).upper().replace(" ", ",  ") + "! " + prose(rng.randint(0, 20))
        rows.append((i, text))
    plain = decontamination.plain
    want = {
        (doc, item, d) for doc, text in rows for item, t in items
        if t and (d := (edit_distance if len(plain(t)) >= 24 else word_distance)(plain(t), plain(text))) <= int(len(plain(t)) * decontamination.RATE)
    }
    docs, table = documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")
    found = lambda: {(r["doc_id"], r["item_id"], r["distance"]) for r in decontamination.contaminations(docs, table).collect()}
    assert len(want) > 20 and found() == want
    monkeypatch.setattr(decontamination, "PASS_CHARACTERS", 1000)
    assert found() == want
    clean = {r["doc_id"] for r in decontamination.without_items(docs, table).collect()}
    assert clean == {doc for doc, _ in rows} - {doc for doc, _, _ in want}


def test_short_items_are_found_as_whole_words():
    items = ["who wrote hamlet", "name the largest ocean", "水的化学式是什么", "art"]
    find = decontamination.ItemSearch(list(enumerate(items))).find
    assert find("q who wrote hamlet a") == [(0, 0, 2)]
    assert find("who wrote hamlets") == []
    assert find("so name the largesst ocean now") == [(1, 1, 3)]
    assert find("rename the largest oceanic") == []
    assert find("请问水的化学式是什么呢") == [(2, 0, 2)]
    assert find("party start") == [] and find("party art") == [(3, 0, 6)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, None), (None, "x " * 40), (2, "")], "item_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.contaminations(docs, items).collect()] == [(7, None)]
    assert decontamination.without_items(docs, items).columns == docs.columns
    assert decontamination.without_items(docs, items.limit(0)).count() == docs.count()
    assert decontamination.contaminations(docs.limit(0), items).collect() == []
