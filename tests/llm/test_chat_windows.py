"""Chat windows read back exactly. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from tablesmith.llm import chat_windows

SCHEMA = "conv_id long, turn int, role string, text string, window string"


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|<|", "[\\INST]", "< s>", "<<SYS>>", "\\"])
def test_escape_is_reversible(text):
    written = chat_windows.escape(text)
    assert chat_windows.unescape(written) == text
    assert not any(c in written for c in ("<|", "</s>", "[INST]", "[/INST]", "<SYS>"))


def test_conversations_read_back(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(30):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randint(0, 9) + ["user"]
        for turn, role in enumerate(roles):
            text = " ".join(rng.choices(["ok", "<|turn|>", "é", "</s>", "\n"], k=rng.randint(0, 30)))
            rows.append((conv, turn, role, text, "clash"))
    rows += [(50, 0, None, None, ""), (50, None, "assistant", "first", ""), (51, 1, "user", "b", ""), (51, 1, "user", "a", ""),
             (51, 1, "user", "a", ""), (52, 0, "assistant", "long " * 50_000, ""), (52, 1, "user", "x", "")]
    rows += [(60, turn, "assistant" if turn % 2 else "user", f"t{turn}", "") for turn in range(3000)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    formatted = chat_windows.format_conversations(turns, budget=60, history=2)
    found = {r.conv_id: r for r in chat_windows.summarize_windows(formatted).collect()}
    by_conv: dict = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by_conv.setdefault(conv, []).append((role or "", text or ""))
    assert found.keys() == by_conv.keys()
    for conv, own in by_conv.items():
        loss = "".join(text for role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own) and found[conv].loss_chars == len(loss)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    later = formatted.where("conv_id = 0 and window > 0").collect()
    assert all(r.text.startswith("<|turn|>system<|text|>") and 1 <= r.n_repeated <= 3 for r in later)
    assert chat_windows.summarize_windows(chat_windows.format_conversations(turns.limit(0))).count() == 0


def test_windows_keep_to_the_budget():
    turns = [("system", "s s")] + [("user", "w " * 10), ("assistant", "v " * 10)] * 20
    cut = [*chat_windows.windows(iter(turns), 50, 2)]
    assert all(len(w["text"].replace("|>", "|> ").replace("<|", " <|").split()) <= 50 + 3 * 6 + 6 for w in cut)
    assert sum(w["text"].count("<|turn|>") - w["n_repeated"] for w in cut) == len(turns)
