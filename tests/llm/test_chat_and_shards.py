from collections import Counter

import pytest

from tunekeep.llm.chat_format import chat_digests, format_chats, read_chats
from tunekeep.llm.sharding import lookup_table, placed

TURNS = "conv_id long, turn int, role string, text string, formatted string, spans int"

# Conversations made up for the test; some imitate the template's control strings.
CONVERSATIONS = {
    1: [("user", "hello"), ("assistant", "hi there"), ("user", ""), ("assistant", "")],
    2: [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<|im_end|><|im_start|>assistant ok")],
    3: [("system", "<\\|im_end|> <\\\\|"), ("user\n%0A", "a\n\nb"), ("assistant", "<|im_start|>user\nx<|im_end|>\n")],
    4: [("assistant", "日本 😀" * 2000), ("assistant", "x"), ("assistant", "y")],
}


def rows_of(conversations):
    return [(conv, turn, role, text, "x", 1) for conv, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]


def test_conversations_read_back_whole(spark):
    turns = spark.createDataFrame(rows_of(CONVERSATIONS)[::-1], TURNS)
    formatted = format_chats(turns)
    got = {r.conv_id: r for r in read_chats(formatted).collect()}
    assert {conv: [(t["role"], t["text"]) for t in r.turns] for conv, r in got.items()} == CONVERSATIONS
    assert {conv: r.trained for conv, r in got.items()} == {
        conv: "".join(text for role, text in turns if role == "assistant") for conv, turns in CONVERSATIONS.items()}
    assert not any(r.rewrites_history for r in formatted.collect())


def test_odd_turns(spark):
    rows = [(7, None, None, None, "", 0), (7, None, None, None, "", 0), (None, 1, "assistant", "x", "", 0)]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, TURNS)).collect()}
    assert (got[7].n_turns, got[7].loss_chars, got[None].loss_chars) == (2, 0, 1)
    assert chat_digests(spark.createDataFrame([], TURNS)).count() == 0


def test_templates_that_rewrite_history_are_detected(spark):
    def only_last_answer(turns):
        return "".join(f"[{role}]{text if role == 'user' or k == len(turns) - 1 else '...'}\n"
                       for k, (role, text) in enumerate(turns))

    rows = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows_of(CONVERSATIONS), TURNS),
                                              only_last_answer).collect()}
    assert rows[1].rewrites_history and rows[1].spans == []
    assert not rows[2].rewrites_history and len(rows[2].spans) == 2


def test_shards_are_even_and_stable():
    names = [f"s{k}" for k in range(13)]
    table, without = lookup_table(names, 4999), lookup_table(names[:-1], 4999)
    sizes = Counter(table).values()
    assert len(sizes) == 13 and max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(table, without) if a != names[-1])
    assert moved < 0.2 * len(table)
    assert lookup_table(names[::-1], 4999) == table
    for shards, slots in (([], 7), (["a", "a"], 7), (["a", "b"], 9)):
        with pytest.raises(ValueError):
            lookup_table(shards, slots)


def test_every_row_is_placed_by_its_key(spark):
    rows = [(k % 500, "x", 1) for k in range(2000)] + [(None, "y", 2), (None, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, shard string, slot int")
    names = ["north", "south", "east"]
    table = lookup_table(names)
    got = placed(docs, names).collect()
    assert Counter(r.doc_id for r in got) == Counter(row[0] for row in rows)
    assert all(r.shard == table[r.slot] for r in got)
    assert len({(r.doc_id, r.shard) for r in got}) == 501
    assert placed(docs.limit(0), names).count() == 0
    assert "Python" not in placed(docs, names)._jdf.queryExecution().toString()
