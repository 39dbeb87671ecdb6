"""Turn chat records of different layouts into canonical turns and format them for training.

A record is a JSON object.  Its fingerprint is a hash of its nested field paths, and
selects a declarative :class:`Layout` that says where its turns are.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|turn|>"
END = "<|end|>"
TRAINED_ROLE = "assistant"
# Control strings of this and other templates: an opening character, the backslashes of earlier escapes, and the rest.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)"

# try_parse_json gives null for a record with a longer text; from_json can be told to read it.
MAX_PARSED_CHARS = 20_000_000
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``fields`` names single fields, each one turn: (path, role), in order.  Or
    ``list_path`` names a list of turns with the fields ``role`` and ``text``,
    whose roles are renamed by ``roles``.  ``paths`` are the record's field
    paths as :func:`field_paths` gives them.
    """

    name: str
    paths: str
    fields: tuple[tuple[str, str], ...] = ()
    list_path: str = ""
    role: str = "role"
    text: str = "text"
    roles: dict[str, str] = field(default_factory=dict)


LAYOUTS = (
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>", list_path="messages", text="content"),
    Layout(
        "conversations",
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
        list_path="conversations",
        role="from",
        text="value",
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout("instruction", "OBJECT<input, instruction, output>", (("instruction", "system"), ("input", "user"), ("output", "assistant"))),
    Layout("instruction without input", "OBJECT<instruction, output>", (("instruction", "user"), ("output", "assistant"))),
    Layout("prompt and response", "OBJECT<prompt, response>", (("prompt", "user"), ("response", "assistant"))),
    Layout("prompt and completion", "OBJECT<completion, prompt>", (("prompt", "user"), ("completion", "assistant"))),
)


def parsed_record(record: Column) -> Column:
    """A JSON text as a variant, null if it is no JSON; an object that is too large for a variant raises an error."""
    long = F.from_json(record, "variant", ANY_LENGTH)
    too_large = F.when(
        F.from_json(record, "map<string, string>", ANY_LENGTH).isNotNull(),
        F.raise_error(F.concat(F.lit("A chat record is too large to be read; its length is "), F.length(record))).cast("variant"),
    )
    return F.coalesce(F.try_parse_json(record), F.when(F.length(record) > MAX_PARSED_CHARS, F.coalesce(long, too_large)))


def field_paths(record: Column) -> Column:
    """The nested field names of a parsed record, without the types of plain values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\(\d+,\d+\))?", "")


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths)


def layout_turns(record: Column, layout: Layout) -> Column:
    """The turns of a record that has ``layout``; null texts are empty."""
    if layout.fields:
        turns = [
            F.struct(F.lit(role).alias("role"), F.coalesce(F.variant_get(record, f"$.{path}", "string"), F.lit("")).alias("text"))
            for path, role in layout.fields
        ]
        return F.array(*turns)
    said = F.variant_get(record, f"$.{layout.list_path}", f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>")

    def canonical(turn: Column) -> Column:
        role = F.coalesce(turn[layout.role], F.lit(""))
        for given, own in layout.roles.items():
            role = F.when(turn[layout.role] == given, F.lit(own)).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(turn[layout.text], F.lit("")).alias("text"))

    return F.transform(said, canonical)


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout``, ``turns`` (role and text in order) in place of ``record``.

    Records that are null, no JSON or of no known layout keep a row with null ``layout`` and ``turns``.
    A record that exceeds the size of a variant (128 MiB) raises an error.
    """
    parsed = records.withColumn(record, parsed_record(F.col(record)))
    marked = parsed.withColumn("turns", fingerprint(field_paths(F.col(record))))
    is_layout = [(F.col("turns") == fingerprint(F.lit(x.paths)), x) for x in layouts]
    name = reduce(lambda rest, x: F.when(x[0], F.lit(x[1].name)).otherwise(rest), is_layout, F.lit(None).cast("string"))
    turns = reduce(
        lambda rest, x: F.when(x[0], layout_turns(F.col(record), x[1])).otherwise(rest), is_layout, F.lit(None).cast(TURNS)
    )
    return marked.withColumns({"layout": name, "turns": turns}).drop(record)


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every control string, so that none is left."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def formatted(turns: Column) -> Column:
    """The training text in segments (``text``, ``trained``), to be joined without anything between.

    A turn is ``<|turn|>role``, a line break, its escaped text and ``<|end|>``
    with a line break.  Only the texts of assistant turns are trained on.  Line
    breaks in a role become spaces.
    """
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit(TURN), F.translate(escaped(t["role"]), "\n", " "), F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
                F.struct(escaped(t["text"]).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")),
                F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("trained")),
            ),
        )
    )


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text."""
    pieces = F.filter(F.split(text, F.lit(r"<\|end\|>\n")), lambda p: p != "")
    head = F.length(F.lit(TURN))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        said = F.substr(piece, F.length(role) + 2)
        return F.struct(unescaped(F.substr(role, head + 1)).alias("role"), unescaped(said).alias("text"))

    return F.transform(pieces, turn)


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with their ``layout``, ``formatted`` training text and its ``segments``, in place of ``record``."""
    found = canonical_turns(records, record)
    return found.withColumn("segments", formatted(F.col("turns"))).withColumn("formatted", joined(F.col("segments"))).drop("turns")


def format_digest(formats: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """What a reader finds in the formatted texts: turns and trained texts with their digests, and sizes."""
    read = formats.select(
        F.col(conv_id).alias("conv_id"),
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"])), "").alias("loss"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
