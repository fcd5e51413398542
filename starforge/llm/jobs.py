"""The operators applied to whole tables: one function of (spark, folder) per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.stage import materialize
from starforge.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file and read back offset, length and checksum of each."""
    from starforge.llm.token_files import read_token_file, write_token_file
    path = f"{run_dir(spark, 'token_file')}/tokens"
    write_token_file(_table(spark, folder, "documents"), path)
    return read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training windows; where each piece of a document went."""
    from starforge.llm.packing import pack_documents
    return pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "window_tokens", "step_group")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Spread all documents over shards of nearly equal bytes; equal texts stay together."""
    from starforge.llm.sharding import assign_shards
    text = F.coalesce("text", F.lit(""))
    rows = materialize(_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "shards")
    return assign_shards(rows, shards, "key", "size", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


# Language sections that may enter the corpus and those that may not.
URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the allow and block rules."""
    from starforge.llm.url_rules import judge_urls
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten highest integer inner products for every hundredth embedding."""
    from starforge.llm.neighbours import top_neighbours
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    # Null, NaN and infinity all fail this comparison.
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = _table(spark, folder, "embeddings").where(finite).select(
        "vec_id", scaled.alias("vector"))
    return top_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k)


BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind, and every span as kind:start:end."""
    from starforge.llm.personal_data import find_personal_data

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["base"])

    def number(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(_table(spark, folder, "documents")).select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    from starforge.llm.contamination import find_contamination
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return find_contamination(docs, _table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality; a third of the labels is held out to test the scores."""
    from starforge.llm.quality import score_quality
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(_table(spark, folder, "documents"),
                           _table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    from starforge.llm.html_text import extract_text
    return extract_text(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    from starforge.llm.similar_texts import similar_groups
    return similar_groups(_table(spark, folder, "documents"))


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the word BPE and decode them again; digests of ids and text."""
    from starforge.llm.word_bpe import decode_ids, encode_texts
    return decode_ids(encode_texts(_table(spark, folder, "documents"))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Reorder all documents for fill-in-the-middle training, and rebuild each from its output."""
    from starforge.llm.fill_in_middle import fill_in_middle, original_text
    restored = original_text(F.col("text"), F.col("form"))
    return fill_in_middle(_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
