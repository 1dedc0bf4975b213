"""Token counts of documents through a cache of content digests.

The cache is a Parquet table of (content, tokenizer, n_tokens): the SHA-256 digests of a text
and of the tokenizer's file, and the count. Documents are joined to it by digest. Only
distinct texts without an entry are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadpulse.llm.tables import free_name, map_batches, read_llm_table
from threadpulse.llm.wordarrays import slices
from threadpulse.session import fresh_path

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
# White space as Unicode defines it, then the rest; Python's \s also has 0x1C to 0x1F.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
REMEMBERED_PIECES = 500_000


class TokenCounter:
    """Counts tokens as the tokenizer's own library does, without added begin or end tokens.

    Byte-level BPE with its usual split pattern never joins characters across the start of
    white space that follows other characters. So a text's count is the sum over such pieces,
    and pieces seen before needn't be encoded again. Other tokenizers get whole texts."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = str(self.tokenizer.pre_tokenizer)
        self.by_piece = (self.tokenizer.normalizer is None and split.startswith("ByteLevel(add_prefix_space=False")
                         and "use_regex=True" in split
                         and not any(t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content)
                                     for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.known: dict[str, int] = {}

    def encoded(self, texts: list[str]) -> Iterator[int]:
        for i in range(0, len(texts), 1000):
            for e in self.tokenizer.encode_batch_fast(texts[i:i + 1000], add_special_tokens=False):
                yield len(e)

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_piece:
            return list(self.encoded(texts))
        pieces = [PIECE.findall(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = list(set().union(*pieces) - self.known.keys())
        self.known.update(zip(new, self.encoded(new)))
        return [sum(map(self.known.__getitem__, p)) for p in pieces]


_counters: dict[str, TokenCounter] = {}


def count_texts(definition: str, tokenizer: str):
    """Function for mapInArrow over (content, text): rows for the cache."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        if tokenizer not in _counters:
            _counters.clear()
            _counters[tokenizer] = TokenCounter(definition)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = _counters[tokenizer].count(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("content"), pa.array([tokenizer] * part.num_rows, pa.string()), pa.array(counts, pa.int64())],
                    names=["content", "tokenizer", "n_tokens"])

    return run


def read_cache(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame:
    """One count for each text digest that the cache has for a tokenizer version.

    Jobs that ran at the same time may both have added a text; their counts are equal."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return cache.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """Add ``n_tokens`` to ``docs``; counts of new texts are appended to ``cache_dir``.

    NULL counts as empty. Texts are digested as they are, since the tokenizer sees white space
    and case. ``tokenizer_file`` is read here and sent to the tasks; it is a few MB. An
    existing column ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(digest.alias("content"), text.alias("text"))
    # Copies are joined within each task first, so a text with very many copies is no burden.
    misses = texts.dropDuplicates(["content"]).join(read_cache(spark, cache_dir, tokenizer), "content", "left_anti")
    counted = map_batches(misses, count_texts(definition, tokenizer), CACHE_SCHEMA)
    counted.write.mode("append").parquet(cache_dir)
    docs = docs.drop("n_tokens")
    key = free_name(docs, "content")
    # Digested before the join, which then needs no text unless the caller does. The second key makes
    # Spark deal out the counts anew, and only then can it split the rows of a very common text.
    keyed, counts = docs.withColumn(key, digest), read_cache(spark, cache_dir, tokenizer)
    same = (keyed[key] == counts["content"]) & (F.substring(keyed[key], 1, 4) == F.substring(counts["content"], 1, 4))
    return keyed.join(counts, same).select(*[keyed[c] for c in docs.columns], counts["n_tokens"])


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                 cache_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text of ``documents``, and which exceed ``limit`` tokens.

    The folder of tokenizer files defaults to TOKENIZER_DIR; a cache is only kept for later
    runs if ``cache_dir`` names one."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_llm_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, path, cache_dir or fresh_path(spark, "token-cache"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
