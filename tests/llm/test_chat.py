"""Chat formatting: whatever the texts hold, parsing gives back the turns."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from saleskiln.llm.chat import conversation_digests, format_conversations, masked_text

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
# made-up turns that imitate the template's control strings, escaped and not
PARTS = ["[INST]", "[/INST]", "</s>", "[\\INST]", "<\\\\/s>", "\\", "[", "<", "a", "\n", "$1", "é"]


def turns_of(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=8).map("".join), min_size=40, max_size=40))
def test_round_trip(spark, texts):
    rows = [(i // 4, i % 4, "assistant" if i % 3 else texts[-i], text) for i, text in enumerate(texts)]
    full = format_conversations(turns_of(spark, rows))
    got = {r["conv_id"]: r for r in full.withColumn("learned", masked_text(full.formatted, full.loss_mask)).collect()}
    for c in range(10):
        own = [r[2:] for r in rows if r[0] == c]
        assert [tuple(t) for t in got[c]["turns"]] == own
        assert got[c]["learned"] == "".join(text for role, text in own if role == "assistant")


def test_odd_rows_and_digests(spark):
    # made-up turns: NULLs, repeated rows, a NULL conversation
    rows = [(1, 1, "assistant", "ok"), (1, 0, "user", None), (1, 1, "assistant", "ok"), (None, None, None, "x")]
    got = {r["conv_id"]: r for r in conversation_digests(turns_of(spark, rows)).collect()}
    assert got[1]["n_turns"] == 3 and got[1]["loss_chars"] == 4 and got[None]["n_turns"] == 1
    whole = {r["conv_id"]: r for r in format_conversations(turns_of(spark, rows)).collect()}[1]
    assert [whole["formatted"][m["start"]: m["end"]] for m in whole["loss_mask"]] == ["ok", "ok"]
    assert got[1]["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\nok\nassistant\nok\n").hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(b"okok").hexdigest()
    assert conversation_digests(turns_of(spark, rows).limit(0)).count() == 0
