"""Chat transcripts as training text with a loss mask.

A template declares which role may follow which, how turns are marked, and
which roles are learnt. A finite-state machine walks the roles of a conversation
and checks their order. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Turn marks begin with ``<|``; ``follows`` maps a state (a role, or "" at the start) to the roles that may come next."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })


def escaped(text: Column) -> Column:
    r"""Put one more backslash between every ``<`` and ``|``, so that no mark is left in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all turns of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Returns one row per conversation: ``conv_id``, ``segments`` (an
    array of ``text`` and ``loss``, whose texts joined are the training text)
    and ``valid`` (whether the machine accepts the roles; all are formatted).

    Turns are ordered by number, then role and text, so repeated turns stay side
    by side. Null roles and texts count as empty; a null id is an id of its own.
    A conversation becomes one row, so it has to fit a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    steps = F.array(*(F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles))
    # The state is the last role, or null once a role came out of turn.
    state = F.aggregate("turns", F.lit(""), lambda s, t: F.when(F.array_contains(steps, F.concat(s, F.lit("\n"), t.role)), t.role))

    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(template.begin), escaped(t.role), F.lit("\n")), F.lit(False)),
            part(escaped(t.text), t.role.isin(*template.learnt)),
            part(F.lit(template.end), F.lit(False)),
        )

    return talks.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), state.isNotNull().alias("valid"))


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read turns and learnt text back from the formatted text and its mask.

    Returns ``conv_id``, ``valid``, ``formatted`` (the training text), ``turns``
    (an array of ``role`` and ``text``) and ``learnt`` (all text under the mask).
    """
    text = F.array_join(F.transform("segments", lambda s: s.text), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text)), "")
    quoted = lambda mark: "\\Q" + mark + "\\E"
    # Every turn ends with a mark, so what follows the last one is empty.
    parts = F.split(F.col("formatted"), quoted(template.end) + "(?=" + quoted(template.begin) + "|\\z)")

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(template.begin) + 1))
        cut = F.position(F.lit("\n"), body)
        return F.struct(unescaped(F.substr(body, F.lit(1), cut - 1)).alias("role"), unescaped(F.substr(body, cut + 1)).alias("text"))

    whole = formatted.select("conv_id", "valid", text.alias("formatted"), learnt.alias("learnt"))
    return whole.withColumn("turns", F.transform(F.filter(parts, lambda p: p != ""), turn))
