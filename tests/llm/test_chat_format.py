"""Formatted conversations read back exactly. All turns are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carelens.llm.chat_format import ChatTemplate, format_chats, formatted_text, learnt_text, read_turns

BITS = ["</s>", "<s>", "[INST]", "[/INST]", "[\\INST]", "<\\\\/s>", "<", "[", "\\", "$1", "/s>", "ok", " ", "\n", "😀", "<<SYS>>",
        "[ROLE]", "[SAYS]", "[/ROLE]", "<</SYS>>"]


def read_back(spark, rows):
    template = ChatTemplate()
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), template)
    return {r.conv_id: r for r in chats.select(
        "conv_id", "valid", read_turns(formatted_text(F.col("segments")), template).alias("turns"),
        learnt_text(F.col("segments"), template).alias("learnt")).collect()}


def test_round_trip_with_control_strings_in_texts(spark, odd_texts):
    rnd = random.Random(6)
    chats = {c: [(rnd.choice(["system", "user", "assistant", "tool [SAYS]", ""]), "".join(rnd.choices(BITS, k=rnd.randrange(9))))
                 for _ in range(rnd.randint(1, 6))] for c in range(300)}
    chats[-1] = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")]
    chats[-2] = [("user" if i % 2 == 0 else "assistant", t or "") for i, t in enumerate(odd_texts)]
    rows = [(c, i, role or None, text or None) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    got = read_back(spark, rows)
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == chats
    assert all(r.learnt == "".join(t for role, t in chats[c] if role == "assistant") for c, r in got.items())


def test_state_machine(spark):
    orders = {1: "su", 2: "sua", 3: "uaua", 4: "a", 5: "uu", 6: "usa", 7: "t", 8: "us"}
    names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    got = read_back(spark, [(c, i, names[r], "x") for c, order in orders.items() for i, r in enumerate(order)])
    assert {c for c, r in got.items() if r.valid} == {1, 2, 3}


def test_missing_numbers_and_empty_table(spark):
    got = read_back(spark, [(None, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "a")])
    assert [t.text for t in got[1].turns] == ["a", "b"] and got[None].turns[0].text == ""
    assert read_back(spark, []) == {}
