"""Chat formatting as an exact round trip. All chats are made up for the tests."""

import json

from pyspark.sql import functions as F

from callgrid.llm.chat_format import (canonical_turns, escape, format_conversations, format_turns, from_turn_rows,
                                      learned_text, read_back, unescape)

TRICKY = ["", "</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user<|text|>", r"<\|end|>", r"[\\INST] [\/INST]", "<<|>", "a\\", "$1 \\$2", "é漢\U0001f600", "x" * 100_000]


def test_layouts_give_the_same_turns(spark):
    asked = {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}
    records = [asked, {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, {"prompt": "q", "completion": "a"},
               {"response": "a", "prompt": "q"}, {"instruction": "q", "output": "a"}, {"instruction": "q", "input": "", "output": "a"},
               {"turns": [{"role": "user", "text": "q"}, {"role": "assistant", "text": "a"}]}]
    rows = spark.createDataFrame([(i, json.dumps(r), "t") for i, r in enumerate(records)] + [(90, '{"other": 1}', "t"), (91, None, "t")],
                                 "id int, record string, parts string").withColumn("record", F.parse_json("record"))
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(rows).collect()}
    assert got == {i: [("user", "q"), ("assistant", "a")] for i in range(len(records))} | {90: None, 91: None}


def test_escape_is_reversible_and_leaves_no_control_string(spark):
    rows = spark.createDataFrame([(t,) for t in TRICKY], "text string").select("text", escape(F.col("text")).alias("safe"))
    for text, safe, back in rows.select("text", "safe", unescape(F.col("safe"))).collect():
        assert back == text
        assert not any(x in safe for x in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_round_trip(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(TRICKY)]
    rows += [(2, 1, "assistant", None), (2, 0, None, "hi"), (2, 0, None, "hi"), (None, None, "<|x", "t")]
    chats = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in chats.select("conv_id", read_back(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    assert got == {1: ([(r, t) for _, _, r, t in rows[:len(TRICKY)]], "".join(TRICKY[1::2])),
                   2: ([("", "hi"), ("", "hi"), ("assistant", "")], ""), None: ([("<|x", "t")], "")}


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_turns(canonical_turns(from_turn_rows(rows))).count() == 0
