"""Preference examples of made-up conversations."""

from cardledger.llm.preference_chat import preference_examples

SCHEMA = "pair_id bigint, chosen boolean, turn bigint, role string, text string, prompt string"


def examples(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return {r["pair_id"]: r for r in preference_examples(turns).collect()}


def side(pair, chosen, *turns):
    return [(pair, chosen, i, role, text) for i, (role, text) in enumerate(turns)]


def rendered(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_prompt_is_the_longest_common_prefix(spark):
    start = [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello"), ("user", "Why?")]
    rows = side(1, True, *start, ("assistant", "Because."), ("user", "Ok")) + side(1, False, *start, ("assistant", "No."))
    r = examples(spark, rows[::-1] + rows[:2])[1]
    assert (r["prompt"], r["prompt_turns"], r["differs"]) == (rendered(*start), 4, True)
    assert [tuple(s) for s in r["chosen"]] == [
        ("<|im_start|>assistant\n", False), ("Because.<|im_end|>\n", True), ("<|im_start|>user\n", False), ("Ok<|im_end|>\n", False),
    ]
    assert "".join(s["text"] for s in r["rejected"]) == rendered(("assistant", "No."))


def test_pairs_without_a_difference(spark):
    a, b, c = ("user", "a"), ("assistant", "b"), ("user", "c")
    rows = side(1, True, a, b) + side(1, False, a, b) + side(2, True, a, b, c) + side(2, False, a, b) + side(3, True, a, b)
    rows += side(4, True, a) + side(4, False, b) + [(5, False, None, None, None), (5, True, None, "user", None), (None, None, 1, "user", "x")]
    out = examples(spark, rows)
    shown = {k: (r["prompt_turns"], r["differs"], len(r["chosen"]) // 2, len(r["rejected"]) // 2) for k, r in out.items()}
    assert shown == {1: (1, False, 1, 1), 2: (1, True, 2, 1), 3: (0, True, 2, 0), 4: (0, True, 1, 1), 5: (0, True, 1, 1), None: (0, True, 0, 1)}


def test_empty_table(spark):
    assert examples(spark, []) == {}
