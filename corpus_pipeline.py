"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tuneprep.llm.decontamination import drop_contaminated
from tuneprep.llm.jaccard import drop_near_duplicates
from tuneprep.llm.packing import pack_documents
from tuneprep.llm.plans import with_checksums
from tuneprep.llm.quality import drop_low_quality
from tuneprep.llm.secrets import redact_secrets
from tuneprep.llm.subwords import CorpusTokenizer
from tuneprep.llm.tables import read_corpus
from tuneprep.runtime import spread, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty documents."""
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each group.

    Null, empty and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_secrets(spread(docs, "doc_id")).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and sequence position. Null text yields one EOS token."""
    return with_checksums(pack_documents(docs, CorpusTokenizer()))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared directory.

    Every stage processes full texts of any length and handles empty input. All but the last preserve extra columns.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
