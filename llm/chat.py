"""Bring prompt, instruction and message tables into one chat template.

The layouts in a table are recognised by fingerprints, hashes of nested field paths, which select
declarative mappings into canonical turns. Turns are written with control marks around
them; control strings inside a text are escaped, so every formatted conversation can be read back.
"""

from __future__ import annotations

import hashlib
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose texts a model learns to produce.
LEARNED_ROLE = "assistant"

_TURNS = "array<struct<role:string,text:string>>"
# Field paths of each known layout, and its turns as a SQL expression over these fields.
_LAYOUTS = [
    (
        ("messages[].role", "messages[].content"),
        "transform(messages, m -> named_struct('role', m.role, 'text', m.content))",
    ),
    (
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> named_struct('role',"
        " CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))",
    ),
    (
        ("instruction", "input", "output"),
        "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', instruction, nullif(input, ''))),"
        " named_struct('role', 'assistant', 'text', output))",
    ),
    (
        ("instruction", "output"),
        "array(named_struct('role', 'user', 'text', instruction), named_struct('role', 'assistant', 'text', output))",
    ),
    (
        ("prompt", "completion"),
        "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', completion))",
    ),
    (("turn", "role", "text"), None),  # one row a turn
]


def field_paths(kind: DataType, path: str = "") -> set[str]:
    """Paths of all leaves of a schema, such as ``messages[].role``."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if isinstance(kind, StructType):
        return set().union(*(field_paths(f.dataType, f"{path}.{f.name}" if path else f.name) for f in kind.fields))
    return {path}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_MAPPINGS = {fingerprint(paths): (set(paths), turns) for paths, turns in _LAYOUTS}


def canonical_turns(table: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row a conversation: ``conv_id`` and ``turns``, an array of (role, text) in order.

    A mapping applies if its fingerprint equals that of the fields it shares with the table; other
    columns do not matter. Each row takes the one with the most fields of those whose columns are not
    all NULL in it, so a table can hold rows of several layouts. An unknown layout raises
    ``ValueError``. NULL roles and texts become empty. Single turns of a conversation stand by
    ``turn``, NULL first, equal ones by role and text; repeated rows stay.
    """
    paths = field_paths(table.schema)
    known = [(own, turns) for print_, (own, turns) in _MAPPINGS.items() if fingerprint(own & paths) == print_]
    if not known:
        raise ValueError(f"no chat mapping for the fields {sorted(paths)}")
    known = [(own, turns) for own, turns in known if not any(own < other for other, _ in known)]
    known.sort(key=lambda mapping: -len(mapping[0]))
    layout = F.coalesce(*(F.when(_filled(own), i) for i, (own, _) in enumerate(known)), F.lit(0))
    parts = []
    for i, (_, turns) in enumerate(known):
        rows = table.where(layout == i) if len(known) > 1 else table
        if turns is None:
            in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
            rows = rows.groupBy(F.col(id_column).alias("conv_id")).agg(in_order.alias("turns"))
        else:
            rows = rows.select(F.col(id_column).alias("conv_id"), F.expr(turns).alias("turns"))
        parts.append(_clean(rows))
    return reduce(DataFrame.union, parts)


def _filled(paths: set[str]) -> Column:
    """Whether any column of these field paths is not NULL."""
    return F.coalesce(*(F.when(F.col(name).isNotNull(), True) for name in sorted({re.split(r"\W", p)[0] for p in paths})), F.lit(False))


def _clean(table: DataFrame) -> DataFrame:
    """``turns`` as strings, without NULLs."""
    clean = F.transform(
        "turns",
        lambda t: F.struct(
            F.coalesce(t["role"].cast("string"), F.lit("")).alias("role"),
            F.coalesce(t["text"].cast("string"), F.lit("")).alias("text"),
        ),
    )
    return table.select("conv_id", F.coalesce(clean, F.array().cast(_TURNS)).alias("turns"))


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control mark can appear."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Write the ``turns`` of each conversation in the template.

    Adds ``pieces``, an array of (piece, learned): the pieces joined are the formatted text, and
    ``learned`` is its loss mask, true for the texts of ``LEARNED_ROLE``. Roles are URL-encoded.
    """

    def pieces(turn: Column) -> Column:
        def piece(text: Column, learned: Column) -> Column:
            return F.struct(text.alias("piece"), learned.alias("learned"))

        return F.array(
            piece(F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n")), F.lit(False)),
            piece(escape(turn["text"]), turn["role"] == LEARNED_ROLE),
            piece(F.lit(END), F.lit(False)),
        )

    return conversations.withColumn("pieces", F.flatten(F.transform("turns", pieces)))


def formatted_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["piece"]), "")


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, unescaped."""
    learned = F.filter(pieces, lambda p: p["learned"])
    return F.array_join(F.transform(learned, lambda p: unescape(p["piece"])), "")


def parse_turns(text: Column) -> Column:
    """Read the turns back from a formatted conversation."""
    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            F.url_decode(F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text"),
        ),
    )


def conversation_digests(table: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Format every conversation of ``table`` and fingerprint what can be read back from the result."""
    done = format_turns(canonical_turns(table, id_column)).select("conv_id", "pieces", formatted_text("pieces").alias("formatted"))
    done = done.withColumn("turns", parse_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("pieces")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
