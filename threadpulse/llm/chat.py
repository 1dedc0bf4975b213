"""Turn prompt, instruction and message records into one chat format with a loss mask.

A record's nested field paths are hashed to a fingerprint, which selects the declared
mapping for that layout. All layouts end as an array of turns (role, text). Turns are
rendered between control strings. Control strings inside texts are escaped so that
they can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import free_name

START, MIDDLE, END = "<|turn|>", "<|says|>", "<|end|>"
# Strings that tokenizers of chat models take for control tokens: <|...|>, <s>, </s>, [INST], [/INST],
# <<SYS>>, <</SYS>>. A backslash after the first character breaks one; one with backslashes gets one more.
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
ESCAPE, UNESCAPE = rf"([<\[])(\\*){CONTROL}", rf"([<\[])\\(\\*){CONTROL}"

LARGEST_RECORD = 128 << 20

# Layouts by an example record. "fields" lists (role, field) pairs in order; "list" names the array of
# turns with its role and text fields.
LAYOUTS = {
    "prompt": {"example": '{"prompt": "", "response": ""}',
               "fields": [("user", "prompt"), ("assistant", "response")]},
    "completion": {"example": '{"prompt": "", "completion": ""}',
                   "fields": [("user", "prompt"), ("assistant", "completion")]},
    "instruction": {"example": '{"instruction": "", "input": "", "output": ""}',
                    "fields": [("system", "instruction"), ("user", "input"), ("assistant", "output")]},
    "short instruction": {"example": '{"instruction": "", "output": ""}',
                          "fields": [("user", "instruction"), ("assistant", "output")]},
    "messages": {"example": '{"messages": [{"role": "", "content": ""}]}',
                 "list": ("messages", "role", "content")},
    "conversations": {"example": '{"conversations": [{"from": "", "value": ""}]}',
                      "list": ("conversations", "from", "value")},
}
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def layout_fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a VARIANT record, whatever the types of its values."""
    paths = F.regexp_replace(F.schema_of_variant(record), r"(: |ARRAY<)(?!OBJECT|ARRAY)[A-Z]+(\([^)]*\))?", "$1")
    return F.xxhash64(paths)


def _turns(record: Column, layout: dict) -> Column:
    if "fields" in layout:
        return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(
            F.try_variant_get(record, f"$.{field}", "string"), F.lit("")).alias("text"))
            for role, field in layout["fields"]])
    items, role, content = layout["list"]
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    listed = F.try_variant_get(record, f"$.{items}", f"array<struct<`{role}`:string,`{content}`:string>>")
    return F.transform(listed, lambda m: F.struct(
        F.coalesce(names[m[role]], m[role], F.lit("")).alias("role"), F.coalesce(m[content], F.lit("")).alias("text")))


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role, text) for the JSON records in ``column``.

    Missing texts and roles become empty. A record that isn't JSON, or whose field paths
    match no layout, keeps its row with a NULL layout and no turns. Texts may have over 20 million
    characters, where Spark's parser stops by default. A record that is too large for a VARIANT
    (128 MB) can't be told from one that isn't JSON, and is an error. Other columns stay.
    """
    json, seen = free_name(records, "parsed"), free_name(records, "seen")
    record = F.from_json(column, "variant", {"maxStringLen": str(2**31 - 1)})
    too_large = record.isNull() & (F.octet_length(column) >= LARGEST_RECORD)
    parsed = records.withColumn(json, F.when(too_large, F.raise_error(F.lit("a chat record has 128 MB or more"))).otherwise(record))
    parsed = parsed.withColumn(seen, layout_fingerprint(F.col(json)))
    name, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role:string,text:string>>")
    for key, layout in LAYOUTS.items():
        same = F.col(seen) == layout_fingerprint(F.parse_json(F.lit(layout["example"])))
        name = F.when(same, F.lit(key)).otherwise(name)
        turns = F.when(same, _turns(F.col(json), layout)).otherwise(turns)
    return parsed.withColumn("layout", name).withColumn("turns", turns).drop(json, seen)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, UNESCAPE, "$1$2$3")


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` for the canonical ``turns``.

    ``loss_spans`` lists start (from 1) and length, in code points, of the escaped texts
    that a model trains on: those of ``trained_role``. No turns give an empty string.
    """
    marked = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == trained_role).alias("trained")))
    begin = F.struct(F.lit(1).cast("long").alias("at"),
                     F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start, length = state["at"] + F.length(turn["head"]), F.length(turn["text"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + len(END)).alias("at"),
                        F.when(turn["trained"], F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    turns = free_name(conversations, "marked")
    whole = F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    return (conversations.withColumn(turns, marked).withColumn("formatted", whole)
            .withColumn("loss_spans", F.aggregate(turns, begin, add)["spans"]).drop(turns))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, unescaped."""
    pieces = F.filter(F.split(formatted, START.replace("|", r"\|")), lambda piece, i: i > 0)
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, MIDDLE, -1), END, 1)).alias("text")))


def read_trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")
