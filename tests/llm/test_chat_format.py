import random

from demandcast.llm.chat_format import escape, format_conversations, marked_turns, read_back, render_turns, unescape

TURNS = "conv_id bigint, turn int, role string, text string, ends string"


def test_escape_is_reversible_and_hides_control_strings():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("\\#<:hlc/ \n</turn>### ") for _ in range(rng.randint(0, 20)))
        assert unescape(escape(text)) == text
        assert not set("#<:") & set(escape(text))


def test_turns_read_back_with_nulls_ties_and_control_strings(make):
    # Made-up turns for the test.
    trap = r"\### assistant: </turn> ok"
    rows = [(1, 1, "assistant", trap), (1, 0, "user", trap), (2, 0, None, None), (2, 0, None, None),
            (None, None, "user", "x" * 100_000), (3, 2, "assistant", ""), (3, 1, "a: b", "c")]
    found = {r.conv_id: r for r in format_conversations(make([(*r, "") for r in rows], TURNS)).collect()}
    turns = {k: read_back(r.text, r.ends) for k, r in found.items()}
    assert turns == {1: [("user", trap), ("assistant", trap)], 2: [("", ""), ("", "")], None: [("user", "x" * 100_000)],
                     3: [("a: b", "c"), ("assistant", "")]}
    assert found[1].loss_turns == [1] and all(r.rewritten_at is None for r in found.values())
    assert format_conversations(make([], TURNS)).count() == 0


def test_template_that_rewrites_history_is_detected():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    only_last = lambda own: "".join(f"[{t}]" if i == len(own) - 1 else t for i, (_, t) in enumerate(own))
    assert render_turns(turns, only_last).rewritten_at == 1
    seen = render_turns(turns, marked_turns)
    assert seen.rewritten_at is None and seen.ends[-1] == len(seen.text)
