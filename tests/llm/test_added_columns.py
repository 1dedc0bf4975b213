"""Columns of the caller keep their values, whatever they are called; very long texts stay whole."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from threadpulse.llm import chat
from threadpulse.llm.mixing import mix_sources
from threadpulse.llm.tokencounts import count_tokens

NAMES = ("edge", "repeats", "need", "mix_source", "pick", "counted", "content", "tokenizer", "parsed", "seen", "marked", "row", "digest")


def kept(before, after):
    """Whether the columns called NAMES hold the same values for each key."""
    rows = [{r[0]: tuple(r[n] for n in NAMES) for r in df.select(df.columns[0], *NAMES).collect()} for df in (before, after)]
    return rows[0] == rows[1] and len(rows[0]) > 2


def named(df):
    return df.withColumns({n: F.concat(F.lit(n), df[df.columns[0]].cast("string")) for n in NAMES})


def test_documents_keep_their_columns(docs, tmp_path):
    own = named(docs.where("length(text) < 5000"))
    assert kept(own, mix_sources(own))
    assert kept(own, count_tokens(own, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "cache")))


def test_chat_records_keep_their_columns(spark):
    records = named(spark.createDataFrame([(i, '{"prompt": "a", "response": "b"}') for i in range(4)], "id long, record string"))
    done = chat.format_turns(chat.canonical_turns(records))
    assert kept(records, done) and set(done.columns) == {*records.columns, "layout", "turns", "formatted", "loss_spans"}


def test_very_long_chat_texts_stay_whole(spark):
    long_text = F.repeat(F.lit("seven <"), 3_000_000)  # 21 million characters
    records = spark.range(1).select(F.to_json(F.struct(F.lit("why").alias("prompt"), long_text.alias("response"))).alias("record"))
    done = chat.format_turns(chat.canonical_turns(records))
    turns = chat.read_turns(F.col("formatted"))
    found = done.select("layout", F.size(turns), turns[1]["text"] == long_text, F.length(chat.read_trained_text(F.col("formatted"), F.col("loss_spans")))).first()
    assert tuple(found) == ("prompt", 2, True, 21_000_000)
