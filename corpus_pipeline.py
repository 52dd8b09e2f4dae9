"""Prepare a text corpus for language-model training, stage by stage.

Each stage works on everything that the one before it kept.  The first four return
documents with all their columns; the last one returns token ids.  Document ids may be
null or repeated: rows are told apart by a key of their own, a column that the first stage
adds under a free name and marks in its metadata.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.llm import bpe, decontamination, personal_data, queries, simhash, toxicity
from cohortree.llm.storage import removed_afterwards, stored
from cohortree.sources.tables import read_table


MARK = {"corpus_row_key": True}
#: Shared words that make a document contaminated, and what counts as a word there.
WINDOW_WORDS, ITEM_WORD = 10, r"[^\x00-/:-@\[-`{-\x7F]+"


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = "_" + name
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key per row, and the key's name.  It is written with the rows, so that it stays the same when they are read again."""
    for field in docs.schema:
        if field.metadata == MARK:
            return docs, field.name
    key = _free_name(docs, "_row")
    return stored(docs.withColumn(key, F.monotonically_increasing_id().alias(key, metadata=MARK)), "keyed"), key


def _texts(docs: DataFrame, key: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), "text")


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys ``dropped`` lists."""
    dropped = stored(dropped.select(F.col("id").alias(key)), "dropped")
    return docs.join(dropped, key, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on two thirds of the labels, rejects."""
    docs, key = _keyed(docs)
    labels = read_table(spark, sf_dir, "labels").where(queries.training_part("doc_id", 3)).select("doc_id", "toxic").distinct()
    labels = docs.select("doc_id", F.col(key).alias("id")).join(labels, "doc_id").select("id", "toxic")
    scores = toxicity.train(_texts(docs, key), labels).score(_texts(docs, key))
    return _without(docs, key, scores.where(F.col("score") >= queries.TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, a null id only if there is no other."""
    docs, key = _keyed(docs)
    groups = stored(simhash.near_duplicates(_texts(docs, key), queries.SHINGLE_WORDS, queries.MAX_BITS).select("id", "component"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))["id"]
    kept = groups.join(docs.select("doc_id", F.col(key).alias("id")), "id").groupBy("component").agg(first.alias("id"))
    return _without(docs, key, groups.join(kept, "id", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a window of ten words with a benchmark item.

    Shorter items have no such window and drop nothing: a phrase of a few words also stands in clean texts.
    """
    docs, key = _keyed(docs)
    items = read_table(spark, sf_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    items = items.where(F.size(F.regexp_extract_all("text", F.lit(ITEM_WORD), F.lit(0))) >= WINDOW_WORDS)
    return _without(docs, key, decontamination.contamination(_texts(docs, key), items, WINDOW_WORDS).where("n_hit > 0"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, such as ``<EMAIL>``; ``n_chars`` follows the new text."""
    clean = _free_name(docs, "_clean")
    found = docs.withColumn(clean, personal_data.redacted(docs))
    changed = {"text": F.coalesce(clean, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length(clean), "n_chars").cast(docs.schema["n_chars"].dataType)
    return found.withColumns(changed).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text decoded from them: ``doc_id, n_tokens, ids, text``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(docs.select(F.col("doc_id").alias("id"), "text"), path), path)
    return decoded.select(F.col("id").alias("doc_id"), "n_tokens", "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again.

    What a stage writes on its way is removed when its result is stored.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        with removed_afterwards(spark):
            result = stage(spark, docs, sf_dir)
            docs = stored(result, name, keep=True)
    return STAGES[-1][1](spark, docs, sf_dir)
