"""Conversations of many layouts as one chat format with a loss mask.

The field paths of a record, hashed, are the fingerprint of its layout.  The
fingerprint selects a declarative mapping that says where turns, roles and texts
are.  The turns are then written in one template, in which control strings inside
texts are escaped, so that the original turns can be read back.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "<|end|>\n"
TURNS_TYPE = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    Either ``turns`` names a list of objects with a role and a text field, or ``fields`` gives
    the role of each turn and the fields whose texts, joined by blank lines, make it up.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self) -> list[str]:
        if self.turns:
            return sorted([f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"])
        return sorted(name for _, names in self.fields for name in names)


LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("turns", "turns", "role", "text"),
    Layout("dialogue", "conversations", "from", "value"),
    Layout("prompt", fields=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("response", fields=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question", fields=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout("instruction", fields=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction with input", fields=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(
        "instruction with system",
        fields=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
    ),
)
#: Other names that layouts use for the three roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}
_KNOWN_FIELDS = sorted({p.split("[].")[-1] for x in LAYOUTS for p in x.paths()} | {x.turns for x in LAYOUTS if x.turns})


def fingerprint(paths: Column) -> Column:
    """Hash of a sorted array of nested field paths."""
    return F.xxhash64(F.array_join(F.array_sort(paths), ","))


def json_paths(record: Column) -> Column:
    """Paths of the known fields of a JSON record, a variant: ``field`` or ``list[].field``.

    Fields that no layout uses are left out, and so is what lies inside a field, so records with
    further or nested fields keep their layout.
    """
    flat = F.map_keys(F.try_variant_get(record, "$", "map<string,variant>"))
    paths = F.filter(flat, lambda name: name.isin(_KNOWN_FIELDS))
    for owner in (x.turns for x in LAYOUTS if x.turns):
        turns = F.try_variant_get(record, f"$.{owner}", "array<map<string,variant>>")
        names = F.array_distinct(F.flatten(F.transform(turns, lambda t: F.map_keys(t))))
        inner = F.filter(names, lambda name: name.isin(_KNOWN_FIELDS))
        prefix = F.lit(f"{owner}[].")
        paths = F.when(F.size(inner) > 0, F.transform(inner, lambda name: F.concat(prefix, name))).otherwise(paths)
    return paths


def _canonical_role(role: Column) -> Column:
    renamed = F.lit(None).cast("string")
    for old, new in ROLE_NAMES.items():
        renamed = F.when(role == old, new).otherwise(renamed)
    return F.coalesce(renamed, role, F.lit(""))


def _mapped_turns(layout: Layout, record: Column) -> Column:
    """The turns of a record that has the given layout."""
    if layout.turns:
        kind = f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>"
        return F.transform(
            F.try_variant_get(record, f"$.{layout.turns}", kind),
            lambda t: F.struct(
                _canonical_role(t[layout.role]).alias("role"), F.coalesce(t[layout.text], F.lit("")).alias("text")
            ),
        )

    def joined(names: tuple[str, ...]) -> Column:
        parts = F.array(*(F.try_variant_get(record, f"$.{n}", "string") for n in names))
        return F.array_join(F.filter(parts, lambda part: F.coalesce(part, F.lit("")) != ""), "\n\n")

    return F.array(*(F.struct(F.lit(role).alias("role"), joined(names).alias("text")) for role, names in layout.fields))


def canonical_turns(records: DataFrame, json_col: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` to rows that hold one JSON record each.

    Records of different layouts may be mixed.  Text that is no JSON, and records whose
    fingerprint no layout has, get nulls.  A missing text counts as empty.
    """
    parsed = records.withColumn("_v", F.try_parse_json(F.col(json_col)))
    marked = parsed.withColumn("_print", fingerprint(json_paths(F.col("_v"))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS_TYPE)
    for known in LAYOUTS:
        here = F.col("_print") == fingerprint(F.array(*map(F.lit, known.paths())))
        layout = F.when(here, known.name).otherwise(layout)
        turns = F.when(here, _mapped_turns(known, F.col("_v")).cast(TURNS_TYPE)).otherwise(turns)
    return marked.withColumns({"layout": layout, "turns": turns}).drop("_v", "_print")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns``, from one row per turn.

    Rows are ordered by ``turn``, then role and text; repeated rows are all kept and a null role
    or text counts as empty.  A conversation becomes one value, so its turns meet in one task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def escape(text: Column) -> Column:
    r"""Make ``<|`` impossible inside a text: ``\`` becomes ``\0`` and ``<|`` becomes ``<\1|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\0")), F.lit("<|"), F.lit("<\\1|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("\\1"), F.lit("")), F.lit("\\0"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    r"""As ``escape``; also ``|`` becomes ``\2`` and the name of the end mark is set apart by ``\3``."""
    safe = F.replace(F.replace(role, F.lit("\\"), F.lit("\\0")), F.lit("|"), F.lit("\\2"))
    return F.when(safe == "end", F.lit("\\3end")).otherwise(safe)


def _unescape_role(role: Column) -> Column:
    plain = F.replace(F.replace(role, F.lit("\\3"), F.lit("")), F.lit("\\2"), F.lit("|"))
    return F.replace(plain, F.lit("\\0"), F.lit("\\"))


def format_chat(conversations: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``segments``: the formatted text in pieces, each with its loss flag.

    The joined pieces are the training text, ``<|role|>text<|end|>`` and a line break per turn.
    Only the texts of assistant turns count towards the loss.
    """

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit("<|"), _escape_role(t["role"]), F.lit("|>")), F.lit(False)),
                segment(escape(t["text"]), t["role"] == "assistant"),
                segment(F.lit(TURN_END), F.lit(False)),
            ),
        )
    )
    return conversations.withColumn("segments", pieces).drop("turns")


def formatted_text() -> Column:
    """The training text of a row with ``segments``."""
    return F.array_join(F.transform("segments", lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text was made from."""
    ended = F.split(formatted, r"<\|end\|>\n")
    parts = F.slice(ended, 1, F.greatest(F.size(ended) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "|>", 1)
        text = F.substr(part, F.length(head) + 3)
        return F.struct(_unescape_role(F.substr(head, F.lit(3))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def _by_layout(gathered: DataFrame) -> DataFrame:
    """Read gathered turns as records of their layout; those too large for a variant are taken as they are."""
    records = gathered.select("conv_id", F.to_json(F.struct("turns")).alias("record"), F.col("turns").alias("_own"))
    own = F.transform("_own", lambda t: F.struct(_canonical_role(t["role"]).alias("role"), t["text"].alias("text")))
    return canonical_turns(records).select("conv_id", F.coalesce("turns", own).alias("turns"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations and describe what reads back from the formatted text."""
    formatted = format_chat(_by_layout(gather_turns(rows))).select("conv_id", "segments", formatted_text().alias("formatted"))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
