"""Chat formatting: tables in many layouts become turns, then text with a loss mask.

A table's layout is recognised by the fingerprint of its nested field paths.  Each
known layout says, as an expression, how its records give turns of a role and a
text.  Turns are written between control strings; the same strings inside a text are
escaped so that they can't end a turn, and reading back restores them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """The paths of all leaf fields in lower case; ``[]`` marks the elements of an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if not isinstance(kind, StructType):
        return [prefix]
    dot = "." if prefix else ""
    return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}{dot}{f.name.lower()}")]


def fingerprint(paths: list[str]) -> str:
    """A hash of field paths that doesn't depend on their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


@dataclass(frozen=True)
class Layout:
    """Fields of a layout, its conversation's id, and its turns as an array of ``role, text``.

    Layouts with one row for each turn name the turn's ``order`` within the id.
    """

    paths: tuple[str, ...]
    id: str
    turns: str
    order: str = ""


def _pair(first: str, second: str) -> str:
    return f"array(struct('user' AS role, {first} AS text), struct('assistant' AS role, {second} AS text))"


def _list(name: str, role: str, text: str) -> str:
    known = f"CASE lower(m.{role}) WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.{role} END"
    return f"transform({name}, m -> struct({known} AS role, m.{text} AS text))"


_TASK = "concat_ws('\n\n', instruction, nullif(input, ''))"
LAYOUTS = (
    Layout(("conv_id", "turn", "role", "text"), "conv_id", "array(struct(role AS role, text AS text))", "turn"),
    Layout(("id", "messages[].role", "messages[].content"), "id", _list("messages", "role", "content")),
    Layout(("id", "conversations[].from", "conversations[].value"), "id", _list("conversations", "from", "value")),
    Layout(("id", "instruction", "input", "output"), "id", _pair(_TASK, "output")),
    Layout(("id", "instruction", "output"), "id", _pair("instruction", "output")),
    Layout(("id", "prompt", "response"), "id", _pair("prompt", "response")),
    Layout(("id", "prompt", "completion"), "id", _pair("prompt", "completion")),
    Layout(("id", "question", "answer"), "id", _pair("question", "answer")),
)


def layout_of(schema: StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout with the most fields whose fingerprint the schema has; other fields are ignored."""
    paths = field_paths(schema)
    for layout in sorted(layouts, key=lambda x: -len(x.paths)):
        if fingerprint([p for p in paths if p in layout.paths]) == fingerprint(list(layout.paths)):
            return layout
    raise ValueError(f"no chat layout has the fields {', '.join(paths)}")


def conversations(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``conv_id`` and ``turns``, an array of ``role, text`` in order.

    Ids keep their type; rows of turns without an id form one conversation.  Null roles
    and texts are empty.  Rows that repeat a turn give it again; turns with equal
    numbers are ordered by role and text.
    """
    layout = layout_of(records.schema, layouts)
    turns = F.transform(
        F.coalesce(F.expr(layout.turns), F.array()),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    found = records.select(F.expr(layout.id).alias("conv_id"), turns.alias("turns"), *([layout.order] if layout.order else []))
    if not layout.order:
        return found
    one = F.struct(F.col(layout.order).alias("n"), F.col("turns")[0].alias("turn"))
    rows = found.groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("rows"))
    return rows.select("conv_id", F.col("rows.turn").alias("turns"))


def _escaped(text: Column) -> Column:
    """One more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _restored(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted(chats: DataFrame) -> DataFrame:
    """``conv_id``, the text ``formatted`` and its loss mask ``loss``.

    Each turn is ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line
    end.  ``loss`` has an element for each turn: ``start`` and ``length`` of the
    assistant's escaped text, counted in characters from the turn's first one, and
    null for other turns.
    """
    role = lambda t: _escaped(F.replace(F.replace(t["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    parts = F.transform("turns", lambda t: F.struct(role(t).alias("role"), _escaped(t["text"]).alias("text")))
    chats = chats.select("conv_id", parts.alias("parts"))
    text = F.transform("parts", lambda p: F.concat(F.lit(START), p["role"], F.lit("\n"), p["text"], F.lit(END + "\n")))
    span = lambda p: F.struct((F.length(p["role"]) + len(START) + 1).alias("start"), F.length(p["text"]).alias("length"))
    loss = F.transform("parts", lambda p: F.when(p["role"] == "assistant", span(p)))
    return chats.select("conv_id", F.array_join(text, "").alias("formatted"), loss.alias("loss"))


def read_back(texts: DataFrame) -> DataFrame:
    """The turns of formatted texts again, and ``learned``: all text under the loss mask, unescaped."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    pieces = F.arrays_zip(F.slice(pieces, 1, F.size(pieces) - 1).alias("piece"), F.col("loss").alias("loss"))

    def turn(x: Column) -> Column:
        role = F.substring_index(F.substr(x["piece"], F.lit(len(START) + 1)), "\n", 1)
        text = F.substr(x["piece"], F.length(role) + len(START) + 2)
        role = F.replace(F.replace(_restored(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), _restored(text).alias("text"))

    learned = F.transform(
        pieces, lambda x: F.coalesce(_restored(F.substr(x["piece"], x["loss"]["start"] + 1, x["loss"]["length"])), F.lit(""))
    )
    return texts.select("conv_id", "formatted", F.transform(pieces, turn).alias("turns"), F.array_join(learned, "").alias("learned"))


def format_report(records: DataFrame) -> DataFrame:
    """Format conversations and sum up what reading them back gives.

    Per conversation: its turns and their digest, the characters that count for the
    loss and their digest, and the length of the formatted text.
    """
    found = read_back(formatted(conversations(records)))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
