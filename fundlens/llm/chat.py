"""Chat formatting: conversations to training text with a loss flag on every segment.

A :class:`Template` declares the markers around a turn, the roles that carry loss and
the allowed role order as a finite-state machine. Texts are escaped, so a message that
contains a marker cannot open or close a turn, and :func:`read_turns` gets the exact
messages back. Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
FAILED = "failed"


@dataclass(frozen=True)
class Template:
    """A turn reads ``opening + role + divider + text + closing``.

    ``follows`` lists for each state (the last turn's role, or ``start``) the roles that
    may come next; a conversation is complete when it ends on a role in ``final``.
    """

    opening: str = "### "
    divider: str = ": "
    closing: str = "</turn>\n"
    trained: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


def _literal(text: str) -> Column:
    return F.lit(text)


def _broken(marker: str) -> str:
    """The marker as it stands in a text: a backslash behind its first character."""
    return marker[0] + "\\" + marker[1:]


def escape(text: Column, markers: tuple[str, ...]) -> Column:
    """Double every backslash, then break every marker in ``text``."""
    doubled = F.replace(text, _literal("\\"), _literal("\\\\"))
    return reduce(lambda c, m: F.replace(c, _literal(m), _literal(_broken(m))), markers, doubled)


def unescape(text: Column, markers: tuple[str, ...]) -> Column:
    """The inverse of :func:`escape`."""
    whole = reduce(lambda c, m: F.replace(c, _literal(_broken(m)), _literal(m)), reversed(markers), text)
    return F.replace(whole, _literal("\\\\"), _literal("\\"))


def _text_markers(t: Template) -> tuple[str, ...]:
    return (t.opening, t.closing.strip())


def _role_markers(t: Template) -> tuple[str, ...]:
    return (*_text_markers(t), t.divider)


def _order(roles: Column, t: Template) -> Column:
    """State of the role machine after ``roles``: the last role, or ``failed`` from the first wrong turn on."""
    steps = [f"{state}\n{role}" for state, after in t.follows.items() for role in after]
    allowed = F.array(*map(F.lit, steps))
    step = lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit("\n"), role)), role).otherwise(FAILED)
    return F.aggregate(roles, F.lit(START), step)


def format_chats(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per ``conv_id`` from rows ``(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``valid`` (the roles follow the template's order and end on a
    final role) and ``segments``, an array of ``(text, loss)`` whose texts joined are
    the training text. Conversations in a wrong order are formatted too.

    A null role or text counts as empty. Turns are sorted by ``turn``, null first; ties
    by role, then text, and repeated rows are repeated turns. Rows without ``conv_id``
    form one conversation. Other columns are ignored; an empty table gives no rows.
    """
    t = template or Template()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)

    def segments(x: Column) -> Column:
        head = F.concat(F.lit(t.opening), escape(x["role"], _role_markers(t)), F.lit(t.divider))
        loss = x["role"].isin(*t.trained)
        return F.array(segment(head, no), segment(escape(x["text"], _text_markers(t)), loss), segment(F.lit(t.closing), no))

    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.select(
        "conv_id",
        _order(F.transform("turns", lambda x: x["role"]), t).isin(*t.final).alias("valid"),
        F.flatten(F.transform("turns", segments)).alias("segments"),
    )


def joined(segments: Column) -> Column:
    """The training text of an array of segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: Template | None = None) -> Column:
    """The ``(role, text)`` array that a training text was made from."""
    t = template or Template()
    parts = F.split(formatted, "\\Q" + t.closing + "\\E")

    def turn(part: Column) -> Column:
        at = F.instr(part, t.divider)
        role = F.substring(part, F.lit(len(t.opening) + 1), at - len(t.opening) - 1)
        text = F.substring(part, at + len(t.divider), F.length(part))
        return F.struct(unescape(role, _role_markers(t)).alias("role"), unescape(text, _text_markers(t)).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def trained_text(segments: Column, template: Template | None = None) -> Column:
    """All text under the loss mask, unescaped and joined."""
    t = template or Template()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], _text_markers(t))), "")


def summarize_chats(chats: DataFrame, template: Template | None = None) -> DataFrame:
    """Sizes and digests of formatted chats, read back from their segments.

    ``turns_sha256`` covers role, line feed, text, line feed for every turn and
    ``loss_sha256`` the text under the loss mask; lengths count code points.
    """
    turns = read_turns(F.col("formatted"), template)
    whole = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    read = chats.withColumn("formatted", joined(F.col("segments"))).withColumns({"turns": turns, "trained": trained_text(F.col("segments"), template)})
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
