"""Chat formatting with any template, and the place of every turn in the result.

A template is a black box: a function from a list of turns to one string. Where
each turn's text ends up is found by rendering growing prefixes of the
conversation and comparing consecutive outputs. What two outputs share belongs
to the earlier turns; a template whose longer output does not keep the earlier
turns as they were rewrites history, and that is reported.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Render = Callable[[Sequence[Turn]], str]

PROBE = "\x00"  # a text that no template starts a closing marker with


def locate_turns(turns: Sequence[Turn], render: Render) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and the span (start, end) of each turn's text in it.

    Every prefix of ``turns`` is rendered and compared with the one before it,
    however long the conversation. Turn k is rendered with its text, without text
    and with a probe character. The last two part where the text begins, and the
    text is as long as the output grew. The spans are None when the template
    rewrites history: a later output changes something up to the end of an earlier
    turn's text.
    """
    spans: list[tuple[int, int]] = []
    before, settled = render([]), 0
    for k, (role, _) in enumerate(turns):
        now, empty, probed = (render([*turns[:k], turn]) for turn in (turns[k], (role, ""), (role, PROBE)))
        if not now[:settled] == empty[:settled] == probed[:settled] == before[:settled]:
            return render(turns), None
        start = settled + len(os.path.commonprefix((empty[settled:], probed[settled:])))
        end = start + len(now) - len(empty)
        if end < start or now[end:] != empty[start:]:
            return render(turns), None
        spans.append((start, end))
        before, settled = now, end
    return before, spans


class MarkedTemplate:
    """Turns between markers; marker strings inside texts are escaped reversibly.

    ``user`` turns stand between ``[INST]`` and ``[/INST]``, ``system`` turns
    between ``[SYS]`` and ``[/SYS]``, ``assistant`` turns between ``<s>`` and
    ``</s>``; any other role is written out: ``[TURN] role [TEXT] text [/TURN]``.
    A marker inside a text gets one more backslash in front than it had, which
    reading back removes. A space separates texts from markers, so a backslash
    at the end of a text never touches one.
    """

    MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("[SYS] ", " [/SYS]"), "assistant": ("<s> ", " </s>")}
    OTHER = ("[TURN] ", " [TEXT] ", " [/TURN]")

    _marker = r"\[/?(?:INST|SYS|TURN|TEXT)\]|</?s>"
    _plain = re.compile(_marker)
    _escaped = re.compile(rf"\\({_marker})")
    _turn = re.compile(
        r"\[INST\] (?P<user>.*?) (?<!\\)\[/INST\]"
        r"|\[SYS\] (?P<system>.*?) (?<!\\)\[/SYS\]"
        r"|<s> (?P<assistant>.*?) (?<!\\)</s>"
        r"|\[TURN\] (?P<role>.*?) (?<!\\)\[TEXT\] (?P<other>.*?) (?<!\\)\[/TURN\]",
        re.DOTALL,
    )

    @classmethod
    def escape(cls, text: str) -> str:
        if "[" not in text and "<" not in text:
            return text
        return cls._plain.sub(r"\\\g<0>", text)

    @classmethod
    def unescape(cls, text: str) -> str:
        return cls._escaped.sub(r"\1", text)

    @classmethod
    def render(cls, turns: Sequence[Turn]) -> str:
        out = []
        for role, text in turns:
            if role in cls.MARKS:
                opening, closing = cls.MARKS[role]
            else:
                opening = cls.OTHER[0] + cls.escape(role) + cls.OTHER[1]
                closing = cls.OTHER[2]
            out.append(opening + cls.escape(text) + closing)
        return "\n".join(out)

    @classmethod
    def read(cls, formatted: str) -> list[Turn]:
        """The turns of a rendered conversation."""
        turns = []
        for m in cls._turn.finditer(formatted):
            if m["role"] is not None:
                turns.append((cls.unescape(m["role"]), cls.unescape(m["other"])))
            else:
                turns.append((m.lastgroup, cls.unescape(m[m.lastgroup])))
        return turns


def format_conversations(turns: DataFrame, render: Render = MarkedTemplate.render) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, rewrites_history, spans``.

    ``turns`` has ``conv_id, turn, role, text``. ``spans`` lists, per turn in
    order, its ``role`` and the ``start`` and ``end`` of its text in
    ``formatted``, in code points; it is null when the template rewrites
    history. A loss mask covers the spans of the roles to learn from.

    Turns go by ``turn``, ties by role and text; repeated rows are repeated
    turns. Null roles and texts are empty, rows without ``conv_id`` form one
    conversation with a null id. A conversation is one record, handled by one
    task. ``render`` must accept any run of turns.
    """
    gathered = (
        turns.groupBy("conv_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("turn").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"),
                    )
                )
            ).alias("turns")
        )
        .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    )

    @F.pandas_udf(
        "formatted string, rewrites_history boolean, spans array<struct<role: string, start: bigint, end: bigint>>"
    )
    def render_all(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for names, said in zip(roles, texts):
            formatted, spans = locate_turns(list(zip(names, said)), render)
            marked = None if spans is None else [{"role": r, "start": s, "end": e} for r, (s, e) in zip(names, spans)]
            rows.append((formatted, spans is None, marked))
        return pd.DataFrame(rows, columns=["formatted", "rewrites_history", "spans"])

    return gathered.select("conv_id", render_all("roles", "texts").alias("done")).select("conv_id", "done.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and reads it back, to compare it with its source.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``:
    the digest of role, newline, text, newline of every turn read back from the
    formatted text, and size and digest of the assistant texts under the loss
    mask, unescaped.
    """

    @F.pandas_udf("turns_read array<string>, loss_text string")
    def read_back(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, marked in zip(formatted, spans):
            turns = [f"{role}\n{said}\n" for role, said in MarkedTemplate.read(text)]
            loss = [MarkedTemplate.unescape(text[s["start"] : s["end"]]) for s in marked if s["role"] == "assistant"]
            out.append((turns, "".join(loss)))
        return pd.DataFrame(out, columns=["turns_read", "loss_text"])

    done = format_conversations(turns).withColumn("back", read_back("formatted", "spans"))
    return done.select(
        "conv_id",
        F.size("back.turns_read").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", "back.turns_read"), 256).alias("turns_sha256"),
        F.length("back.loss_text").cast("long").alias("loss_chars"),
        F.sha2("back.loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
