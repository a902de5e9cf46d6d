"""All turns here are made up for the tests."""

import hashlib

from footfall.llm import chat

SCHEMA = "conv_id long, turn long, role string, seq long, kind string, text string, formatted string"
TEXTS = ["</s>[INST] ok [/INST]", r"<\/s>", r"[\INST] [\\/INST] \\", "[[INST]]</s", "<", "", "é\n $1 \\ x", "[INST] a [/INST]"]


def test_events_fold_into_final_messages(spark):
    log = [(1, 1, "assistant", 5, "delta", "wor"), (1, 1, "assistant", 6, "delta", "ld"), (1, 0, "user", 1, "delta", "helo"), (1, 0, "user", 2, "edit", "hello"),
           (1, 1, "assistant", 3, "delta", "draft"), (1, 1, "assistant", 4, "regenerate", None), (1, 2, "user", 7, "delta", None), (1, 2, None, None, "delta", "first "),
           (2, 0, None, 1, "delta", "again"), (2, 0, None, 1, "delta", "again")]
    got = chat.fold_events(spark.createDataFrame([(*e, "clash") for e in log], SCHEMA)).collect()
    assert sorted(((r.conv_id, r.turn, r.role, r.text) for r in got), key=str) == [
        (1, 0, "user", "hello"), (1, 1, "assistant", "world"), (1, 2, None, "first "), (2, 0, None, "againagain")]


def test_texts_are_read_back_unchanged(spark):
    rows = [(c, t, role, text) for c in range(3) for t, text in enumerate(TEXTS) for role in [["user", "assistant", "odd </s> role"][(t + c) % 3]]]
    rows += [(7, 0, None, None), (8, 0, "assistant", "long " * 200_000), (9, None, "user", "x"), (9, None, "user", "x")]
    whole = chat.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in whole.select("*", chat.read_turns().alias("turns"), chat.read_learned().alias("learned")).collect()}
    digests = {r.conv_id: r for r in chat.summarise(whole).collect()}
    for conv in (0, 1, 2, 7, 8, 9):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[conv].learned == learned
        assert got[conv].formatted == "".join(s.text for s in got[conv].segments)
        d = digests[conv]
        assert (d.n_turns, d.loss_chars, d.formatted_chars) == (len(own), len(learned), len(got[conv].formatted))
        assert d.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert d.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_text_ends_a_turn(spark):
    out = chat.render(spark.createDataFrame([(1, 0, "user", TEXTS[0])], "conv_id long, turn long, role string, text string")).first().formatted
    assert out.count(chat.TURN_END) == 1 and out.count("[INST]") == 1
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
