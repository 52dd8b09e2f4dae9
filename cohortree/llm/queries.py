"""Ready-made corpus jobs: each takes ``(spark, data_dir)`` and covers a whole table of that folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortree.llm import bpe, decontamination, language_model, merkle, personal_data, quality, sharding, simhash, token_counts, toxicity, vector_links, warc, whitening
from cohortree.session import shared_dir
from cohortree.sources.tables import read_table

CONTEXT_TOKENS = 2048
SHARDS = 24
TOXIC_FROM = 0.7
GOOD_FROM = 0.5
MIN_COSINE = 0.93
SHINGLE_WORDS, MAX_BITS = 3, 3
COMPONENTS = 32


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(_texts(spark, data_dir), SHINGLE_WORDS, MAX_BITS)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the context length."""
    counts = token_counts.count_tokens(_texts(spark, data_dir), _tokenizer("word_bpe_49k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of each document when the corpus is cut into shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    sizes = _texts(spark, data_dir).select(
        F.col("id").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.assign_shards(sizes, ["doc_id"], "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    path = _tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_texts(spark, data_dir), path), path)
    return decoded.select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside windows that occur in benchmark items, and the digest of those items' ids."""
    items = read_table(spark, data_dir, "benchmark").select(F.col("item_id").alias("id"), "text")
    found = decontamination.contamination(_texts(spark, data_dir), items)
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("item_ids", ","), "UTF-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and report each page's record."""
    path = f"{shared_dir(spark)}/archives-{os.urandom(16).hex()}"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda c: F.nullif(F.regexp_extract(c, r"page:(-?[0-9]+)>$", 1), F.lit("")).cast("long")
    damage = F.raise_error(F.concat(F.lit("damaged archive "), F.col("path"), F.lit(": "), F.col("problem"))).cast("boolean")
    return warc.read_archives(spark, path).where(F.when(F.col("problem").isNull(), True).otherwise(damage)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def training_part(doc_id: str, parts: int) -> Column:
    """True for rows that models learn from: all parts of a split by the id's checksum but the second."""
    return F.pmod(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")), F.lit(parts)) != 1


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, from models trained on two thirds of the labels."""
    docs = _texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(training_part("doc_id", 3)).select(F.col("doc_id").alias("id"), "toxic")
    scores = toxicity.train(docs, labels).score(docs).withColumnRenamed("id", "doc_id")
    return scores.select(
        "doc_id", (~training_part("doc_id", 3)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, from dictionaries built on two thirds of the labels."""
    docs = _texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(training_part("doc_id", 3)).select(F.col("doc_id").alias("id"), "quality")
    scores = quality.train(docs, labels).score(docs).withColumnRenamed("id", "doc_id")
    return scores.select(
        "doc_id", (~training_part("doc_id", 3)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of each embedding among those with the same label; the smallest id of a group is kept."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return vector_links.near_duplicate_vectors(vectors, MIN_COSINE).select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard personal data in each document by kind, and the places of all spans found."""
    listing = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.array(*map(F.lit, personal_data.KINDS))[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda i: F.size(F.filter("standard", lambda s: s["kind"] == i)).cast("long")
    return personal_data.find_spans(_texts(spark, data_dir)).select(
        F.col("id").alias("doc_id"), *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(F.encode(listing(F.col("standard")), "UTF-8"), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under word counts and under the language model, learned from four fifths of them."""
    docs = _texts(spark, data_dir)
    return language_model.score_texts(docs, docs.where(training_part("id", 5))).select(
        F.col("id").alias("doc_id"), (~training_part("id", 5)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether its proof notices that capitals were lowered in every fifth text."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    docs = read_table(spark, data_dir, "documents").select(*columns)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, lowered).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", merkle.digest(*columns).alias("leaf"), merkle.digest(*columns[:-1], changed).alias("found_leaf"))
    folded = merkle.folded("found_leaf", "siblings")
    return merkle.build_manifest(rows, "source", "doc_id", "leaf").proofs().select(
        "doc_id", "leaf", "subroot", "root", merkle.sibling_digest("siblings").alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the leading components of all embeddings, scaled to variance 1; one row per component."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return whitening.whiten(vectors, COMPONENTS).select(
        F.col("id").alias("vec_id"), "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "value"),
    ).select("vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")
