"""Conversations as training text: one string per conversation, with the parts that count for the loss.

A template says how a turn of each role is marked and which roles may follow
each other. Everything here is built-in Spark functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
# Turns that are put together at once, before the parts of a conversation meet.
BLOCK_TURNS = 256


@dataclass(frozen=True)
class Template:
    """How roles are written, and the turn order as a machine whose state is the role before.

    ``marks`` gives each role the text before and after its turns; those of
    ``other`` mark turns of any other role, whose name then goes before
    ``named``. Marks hold no backslash and begin with a bracket. ``after``
    lists the roles allowed after each role and at the start. ``learned``
    roles count for the loss, without their marks.
    """

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str]
    named: str
    after: dict[str, tuple[str, ...]]
    learned: tuple[str, ...]

    def controls(self) -> list[str]:
        return [mark for pair in (*self.marks.values(), self.other) for mark in pair] + [self.named]


INSTRUCTIONS = Template(
    marks={"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[TURN]", "[/TURN]"),
    named="[SAYS]",
    after={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    learned=("assistant",),
)


def _guarded(template: Template, guards: str) -> str:
    """A pattern of the template's control strings with ``guards`` after their first character."""
    rest = sorted({re.escape(mark[1:]) for mark in template.controls()}, key=len, reverse=True)
    first = "".join(sorted({re.escape(mark[0]) for mark in template.controls()}))
    return rf"([{first}]){guards}({'|'.join(rest)})"


def escaped(text: Column, template: Template = INSTRUCTIONS) -> Column:
    """``text`` with a backslash put into every control string, and one more where some are in it already."""
    return F.regexp_replace(text, _guarded(template, r"(\\*)"), r"$1\\$2$3")


def unescaped(text: Column, template: Template = INSTRUCTIONS) -> Column:
    return F.regexp_replace(text, _guarded(template, r"\\(\\*)"), "$1$2$3")


def _by_role(role: Column, values: dict[str, Column], otherwise: Column) -> Column:
    found = otherwise
    for name, value in values.items():
        found = F.when(role == name, value).otherwise(found)
    return found


def _segments(turn: Column, template: Template) -> Column:
    """A turn as (text, loss) pieces: its opening mark, what it says and its closing mark."""
    role, text = turn["role"], escaped(turn["text"], template)
    before = _by_role(role, {name: F.lit(opening) for name, (opening, _) in template.marks.items()},
                      F.concat(F.lit(template.other[0]), escaped(role, template), F.lit(template.named)))
    after = _by_role(role, {name: F.lit(closing) for name, (_, closing) in template.marks.items()}, F.lit(template.other[1]))
    pieces = [(before, F.lit(False)), (text, role.isin(*template.learned)), (after, F.lit(False))]
    return F.array(*[F.struct(t.alias("text"), loss.alias("loss")) for t, loss in pieces])


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: conv_id, n_turns, n_misplaced and segments, which together are its formatted text.

    ``turns`` has conv_id, turn, role and text; other columns play no part.
    Turns are put in order of ``turn``, null first and ties by role and text;
    repeated rows are repeated turns. A null text or role counts as empty.
    ``n_misplaced`` counts turns that the template does not allow after the
    one before; they are written all the same. ``segments`` holds pieces of
    the text with their loss flags, three for each turn. Rows without a
    conv_id are left out.
    """
    empty = F.lit("")
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"),
        F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")).alias("t"))
    blocks = rows.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    allowed = F.create_map(*[F.lit(x) for before, roles in template.after.items() for role in roles for x in (f"{before}>{role}", True)])
    misplaced = F.transform(F.col("turns"), lambda t, i: F.when(i > 0, F.concat(F.get("turns", i - 1)["role"], F.lit(">"), t["role"])))
    written = blocks.select(
        "conv_id", "block", F.size("turns").alias("n"), F.get("turns", F.lit(0))["role"].alias("first"), F.element_at("turns", -1)["role"].alias("last"),
        F.size(F.filter(misplaced, lambda step: step.isNotNull() & ~F.map_contains_key(allowed, step))).alias("misplaced"),
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"))
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "n", "first", "last", "misplaced", "segments"))).alias("b"))
    between = F.transform(F.col("b"), lambda b, i: F.concat(F.when(i > 0, F.get("b", i - 1)["last"]).otherwise(F.lit(START)), F.lit(">"), b["first"]))
    total = F.aggregate("b", F.lit(0), lambda s, b: s + b["misplaced"]) + F.size(F.filter(between, lambda step: ~F.map_contains_key(allowed, step)))
    return whole.select(
        "conv_id", F.aggregate("b", F.lit(0), lambda s, b: s + b["n"]).cast("long").alias("n_turns"), total.cast("long").alias("n_misplaced"),
        F.flatten(F.transform("b", lambda b: b["segments"])).alias("segments"))


def turns_of(formatted: Column, template: Template = INSTRUCTIONS) -> Column:
    """The turns (role, text) written in a formatted text."""
    pairs = [*template.marks.values(), template.other]
    turn = "|".join(rf"{re.escape(opening)}.*?{re.escape(closing)}" for opening, closing in pairs)

    def inside(x: Column, opening: str, closing: str) -> Column:
        return F.substring(x, F.lit(len(opening) + 1), F.length(x) - len(opening) - len(closing))

    def read(x: Column) -> Column:
        says = inside(x, *template.other)
        cut = F.instr(says, template.named)
        found = F.struct(unescaped(F.substring(says, F.lit(1), cut - 1), template).alias("role"),
                         unescaped(F.substring(says, cut + len(template.named), F.length(says)), template).alias("text"))
        for name, (opening, closing) in template.marks.items():
            known = F.struct(F.lit(name).alias("role"), unescaped(inside(x, opening, closing), template).alias("text"))
            found = F.when(F.startswith(x, F.lit(opening)), known).otherwise(found)
        return found

    return F.transform(F.regexp_extract_all(formatted, F.lit(f"(?s){turn}"), F.lit(0)), read)


def read_back(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """What formatted conversations say: their turns, and all text that counts for the loss."""
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template))
    whole = formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    return whole.select("conv_id", turns_of(F.col("formatted"), template).alias("turns"), F.array_join(learned, "").alias("learned"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Digests of formatted conversations, worked out from the formatted text and the loss flags alone."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted, template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
