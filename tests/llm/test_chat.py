"""Formatted chats give back every turn, and the loss mask covers the learned texts alone."""

import hashlib
import random

from vectorlane.llm import chat

# Made-up turns: their texts imitate control strings, escapes and the fixed parts around a text.
TEXTS = ["", "ok", r"\### Assistant: </turn> ok", "###", "####", "</turn>\n", "</", "\\", "\\h\\l", "a\nb", "é漢😀", "0", "1", "### user\nhi</turn>\n### assistant\n"]


def test_digests_match_the_input(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "tool\n#<x"]), rng.choice(TEXTS)) for c in range(60) for t in range(rng.randint(1, 8))]
    rows += [(None, 0, None, None), (None, 1, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {r.conv_id: r for r in chat.digest_chats(chat.format_chats(turns)).collect()}
    assert len(found) == 61
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, r in found.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
        assert r.formatted_chars == len(chat.marked_turns(own))


def test_templates_that_rewrite_history_are_marked():
    only_last = lambda turns: "".join(f"[{role}]{text if i == len(turns) - 1 else '...'}" for i, (role, text) in enumerate(turns))
    found = chat.format_turns([("user", "first"), ("assistant", "second")], only_last, "assistant")
    assert found["rewrites_history"] and not found["loss_spans"]
    with_start = lambda turns: "<s>" + "".join(f"<{role}>{text}</{role}>" for role, text in turns)
    found = chat.format_turns([("user", "</user>"), ("assistant", "</a")], with_start, "assistant")
    (begin, until), = found["loss_spans"]
    assert found["formatted"][begin:until] == "</a" and not found["rewrites_history"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest_chats(chat.format_chats(empty)).count() == 0
