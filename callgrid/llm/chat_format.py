"""Chat records of differing layouts as one training format.

A record's layout is recognised by its schema fingerprint: the hash of its
nested field paths. Each known fingerprint selects a declarative mapping to
canonical turns (role and text). The turns are then written with marks between
them; control strings inside roles and texts are escaped so that they can't be
taken for marks, and reading back restores them exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Beginnings of what chat templates treat as control strings: <| ... and <s> </s> [INST] [/INST]
_CONTROL = r"([<\[])%s(\\*)(\||/?s>|/?INST\])"

_TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths as Spark names a variant's schema, without types, and SQL for the turns.

    The SQL reads the record as ``record``."""

    paths: str
    turns: str


def _listed(field: str, role: str, text: str) -> str:
    return (f"transform(variant_get(record, '$.{field}', 'array<struct<{role}: string, {text}: string>>'), "
            f"t -> struct(t.{role} AS role, t.{text} AS text))")


def _fields(**roles: str) -> str:
    turns = ", ".join(f"struct('{role}' AS role, {text} AS text)" for role, text in roles.items())
    return f"array({turns})"


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", _listed("messages", "role", "content")),
    Layout("OBJECT<turns: ARRAY<OBJECT<role, text>>>", _listed("turns", "role", "text")),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", _listed("conversations", "`from`", "value")),
    Layout("OBJECT<completion, prompt>", _fields(user=_field("prompt"), assistant=_field("completion"))),
    Layout("OBJECT<prompt, response>", _fields(user=_field("prompt"), assistant=_field("response"))),
    Layout("OBJECT<instruction, output>", _fields(user=_field("instruction"), assistant=_field("output"))),
    Layout("OBJECT<input, instruction, output>",
           _fields(user=f"concat_ws('\\n', {_field('instruction')}, nullif({_field('input')}, ''))", assistant=_field("output"))),
)
#: Names that some layouts give the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def schema_fingerprint(record: Column) -> Column:
    """MD5 of a variant's nested field paths; scalar types don't matter."""
    return F.md5(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)\w+(\(\d+,\s*\d+\))?", ""))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``turns`` (array of role and text) in place of the variant column.

    Null roles and texts become empty. A record of an unknown layout, or a null
    one, has null turns.
    """
    known = F.lit(None).cast(_TURNS)
    rows = records.withColumnRenamed(record, "record").withColumn("__print", schema_fingerprint(F.col("record")))
    for layout in LAYOUTS:
        known = F.when(F.col("__print") == F.md5(F.lit(layout.paths)), F.expr(layout.turns)).otherwise(known)
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return rows.withColumn("turns", F.transform(known, lambda t: F.struct(
        F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
        )).drop("record", "__print")


def escape(text: Column) -> Column:
    """Put one more backslash inside every control string."""
    return F.regexp_replace(text, _CONTROL % "", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped control string; undoes ``escape``."""
    return F.regexp_replace(text, _CONTROL % r"\\", "$1$2$3")


def format_turns(chats: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``chats`` with ``formatted`` and ``loss_spans`` in place of ``turns``.

    ``loss_spans`` are the code point ranges (start, end) of ``formatted`` that
    training learns: the escaped texts of ``trained_role``. Null turns give nulls.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == trained_role).alias("trained")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def step(done, part):
        begin = done["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(part["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return (chats.withColumn("parts", parts).withColumn("formatted", whole)
                 .withColumn("loss_spans", F.aggregate("parts", start, step)["spans"]).drop("parts", "turns"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted chat, roles and texts as they were."""
    pieces = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.greatest(F.lit(0), F.size(F.split(formatted, r"<\|turn\|>")) - 1))
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped and joined without anything between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def from_turn_rows(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) rows as one record of layout ``turns`` per conversation, in order of turn.

    Rows with equal turns are ordered by role and text; a null turn comes first."""
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(ordered.alias("rows")).select("conv_id", F.to_variant_object(F.struct(
        F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))).alias("record"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Formatted chats of conversation rows: conv_id, formatted, loss_spans."""
    return format_turns(canonical_turns(from_turn_rows(rows)))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Counts and checksums of conversations, read back from their formatted text."""
    chats = format_conversations(rows).withColumn("turns", read_back(F.col("formatted"))).withColumn(
        "learned", learned_text(F.col("formatted"), F.col("loss_spans")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
