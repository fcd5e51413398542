"""From raw documents to packed training windows, one stored stage after another.

Each stage takes (spark, docs, sf_dir) and works on all rows that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.contamination import remove_contaminated
from starforge.llm.ids import stored_ids
from starforge.llm.packing import pack_documents
from starforge.llm.personal_data import redact_personal_data
from starforge.llm.quality import score_quality
from starforge.llm.similar_texts import similar_groups
from starforge.session import run_dir

# Texts that share 80% of their five-word shingles are near duplicates.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    scores = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = stored_ids(scores.where("score < 0.5").select("doc_id"))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates."""
    groups = similar_groups(docs, SIMILAR_PERCENT, SHINGLE_WORDS)
    copies = stored_ids(groups.where("doc_id != component_id").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least 5% repeats benchmark items."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the text by its kind."""
    return redact_personal_data(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training windows, one row per piece with its token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_people),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read by the next stage."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
