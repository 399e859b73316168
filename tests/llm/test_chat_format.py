"""Chat formatting: round trips, spans and templates that rewrite history. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from docpairs.llm.chat_format import MarkedTemplate, conversation_digests, format_conversations, locate_turns

_bits = st.sampled_from(["[INST]", "[/INST]", "</s>", "<s>", "\\", " ", "\n", "[TEXT]", "[/TURN]", "[SYS]", "a", "</", "s>", "["])
_text = st.lists(_bits, max_size=7).map("".join)
_turns = st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", "", "[TEXT] "]), _text), max_size=20)


@settings(max_examples=400, deadline=None)
@given(_turns)
def test_round_trip_and_spans(turns):
    formatted, spans = locate_turns(turns, MarkedTemplate.render)
    assert MarkedTemplate.read(formatted) == turns
    assert [MarkedTemplate.unescape(formatted[s:e]) for s, e in spans] == [t for _, t in turns]


def test_templates_that_rewrite_history_are_reported():
    def last_answer_only(turns):
        last = len(turns) - 1
        return "".join(f"<{r}>{t if r == 'user' or i == last else ''}<end>" for i, (r, t) in enumerate(turns))

    long = [("user", "a"), ("assistant", "b")] * 30
    assert locate_turns(long, last_answer_only)[1] is None
    turns = long[:2] + [("user", "c")]
    assert locate_turns(turns, last_answer_only) == ("<user>a<end><assistant><end><user>c<end>", None)

    def closing_line(turns):
        return "".join(f"<{r}>{t}" for r, t in turns) + "<end of talk>"

    formatted, spans = locate_turns(turns, closing_line)
    assert [formatted[s:e] for s, e in spans] == ["a", "b", "c"]

    def last_turns_only(turns):
        return "".join(f"<{r}>{t if i >= len(turns) - 20 else ''}" for i, (r, t) in enumerate(turns))

    assert locate_turns(long, last_turns_only)[1] is None

    def numbered(turns):
        return "".join(f"<{i} {r}>{t}" for i, (r, t) in enumerate(turns))

    formatted, spans = locate_turns(long, numbered)
    assert formatted == numbered(long) and [formatted[s:e] for s, e in spans] == ["a", "b"] * 30


def test_rare_changes_in_long_conversations_are_reported():
    turns = [("user" if i % 2 else "assistant", f"turn {i} </s>") for i in range(60)]

    def every_twelfth(turns):
        return "".join(f"<{r}>{t if len(turns) % 12 or i != 3 else ''}" for i, (r, t) in enumerate(turns))

    assert locate_turns(turns[:11], every_twelfth)[1] is not None
    assert locate_turns(turns[:13], every_twelfth)[1] is None
    assert locate_turns(turns[:59], every_twelfth)[1] is None

    formatted, spans = locate_turns(turns * 5, MarkedTemplate.render)
    assert [MarkedTemplate.unescape(formatted[s:e]) for s, e in spans] == [t for _, t in turns * 5]


def test_table_with_odd_rows(spark):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (2, 0, None, None),
        (2, 0, None, None),
        (None, None, "assistant", "x" * 50_000),
        (3, 0, "assistant", "é\\"),
        (3, 1, "assistant", ""),
        (3, 2, "assistant", "z"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id bigint, turn bigint, role string, text string, spans int")
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    said = "</s>[INST] ok [/INST]"
    assert got[1].turns_sha256 == sha(f"user\n{said}\nassistant\n{said}\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (2, len(said), sha(said))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (2, sha("\n\n\n\n"), 0)
    assert got[None].loss_chars == 50_000
    assert (got[3].loss_chars, got[3].loss_sha256) == (3, sha("é\\z"))
    assert format_conversations(turns.where("false")).count() == 0
