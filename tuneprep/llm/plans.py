"""Prebuilt plans that run the corpus operators on a data directory: ``plan(spark, data_dir)`` returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    log1p,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from tuneprep.llm.chosen_paths import DEFAULT_TREES, duplicate_components
from tuneprep.llm.clustering import (
    DEFAULT_KMEANS_CONFIG,
    KMeansConfig,
    cluster_vectors,
    with_inertia,
)
from tuneprep.llm.decontamination import MIN_CONTAINMENT, find_contamination
from tuneprep.llm.derivatives import build_derivatives
from tuneprep.llm.extraction import extract_main_text
from tuneprep.llm.jaccard import DEFAULT_MINHASH_CONFIG, cluster_near_duplicates
from tuneprep.llm.language import (
    DEFAULT_KERNEL,
    KernelSettings,
    fit_language_classifier,
    identify_languages,
)
from tuneprep.llm.loops import (
    DEFAULT_REPETITION_CONFIG,
    RepetitionConfig,
    find_runs,
    summarize_runs,
)
from tuneprep.llm.minhash import MinHashConfig
from tuneprep.llm.packing import (
    DEFAULT_LIMITS,
    PackingLimits,
    pack_documents,
    pack_examples,
)
from tuneprep.llm.path_trees import PathTreeConfig
from tuneprep.llm.ppm import ORDER, score_documents
from tuneprep.llm.quality import score_quality
from tuneprep.llm.secrets import GENERIC_DETECTORS, find_secrets
from tuneprep.llm.sharding import assign_shards
from tuneprep.llm.subwords import CorpusTokenizer
from tuneprep.llm.tables import read_corpus
from tuneprep.llm.warc import read_records, write_records
from tuneprep.operators.chat import with_training_messages
from tuneprep.operators.tokens import response_labels
from tuneprep.plans.inputs import InputTables
from tuneprep.runtime import spread, stage
from tuneprep.settings import TRAIN

# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16

# Fits several examples of typical length. Up to half of the tokens may need logits.
INSTRUCTION_LIMITS = PackingLimits(tokens=2048, segments=8, loss_tokens=1024)


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    resemblance: MinHashConfig = DEFAULT_MINHASH_CONFIG,
) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of other documents it is similar to."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents"), resemblance
    )


def build_packed_pieces(
    spark: SparkSession,
    data_dir: str,
    limits: PackingLimits = DEFAULT_LIMITS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position in its training sequence and token id checksum."""
    pieces = pack_documents(
        read_corpus(spark, data_dir, "documents"), CorpusTokenizer(vocabulary), limits
    )
    return with_checksums(pieces).drop("ids")


def build_packed_instructions(
    spark: SparkSession, data_dir: str, limits: PackingLimits = INSTRUCTION_LIMITS
) -> DataFrame:
    """Pack the labelled training pairs into sequences with limits on tokens, examples and loss tokens.

    A pair that exceeds a limit on its own is split across sequences, so no tokens are dropped.
    """
    inputs = InputTables(spark, data_dir)
    examples = response_labels(
        with_training_messages(inputs.pairs(TRAIN)), inputs.tokenizer()
    )
    return pack_examples(
        stage(examples.select("example_id", "input_ids", "labels"), "examples"), limits
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so data loaders can verify what they read."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def find_benchmark_leaks(
    spark: SparkSession, data_dir: str, threshold: float = MIN_CONTAINMENT
) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its containment score."""
    docs, items = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, threshold)


def report_secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, with counts and a digest for the generic kinds.

    Secret values are never included. Spans cover the whole match, so an assignment's span runs from its keyword to
    the end of its value.
    """
    generic_kinds = [detector.kind for detector in GENERIC_DETECTORS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(
        _read_document_texts(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def crawl_derivatives(
    spark: SparkSession,
    crawl_dir: str,
    output: str | None = None,
    max_payload_bytes: int | None = None,
) -> DataFrame:
    """Build metadata and plain-text records from WARC files. If ``output`` is set, write them partitioned by type."""
    records = build_derivatives(
        read_records(spark, crawl_dir),
        ("file", "offset"),
        max_payload_bytes=max_payload_bytes,
    )
    if output is not None:
        records = stage(records, "derivatives")
        write_records(records, output, partition_by=("warc_type",))
    return records


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    articles = extract_main_text(
        spread(read_corpus(spark, data_dir, "pages"), "page_id")
    )
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def assess_document_quality(
    spark: SparkSession, data_dir: str, min_quality: float = 0.5
) -> DataFrame:
    """Return each document's basic counts, quality filter result and posterior probability of being high quality."""
    scored_df = score_quality(
        read_corpus(spark, data_dir, "documents"), min_quality=min_quality
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def predict_document_languages(
    spark: SparkSession, data_dir: str, kernel: KernelSettings = DEFAULT_KERNEL
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    is_held_out = _is_held_out(folds=4)
    classifier = fit_language_classifier(
        read_corpus(spark, data_dir, "documents").where(~is_held_out), kernel
    )
    predictions = identify_languages(_read_document_texts(spark, data_dir), classifier)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def assign_document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes and split by language, source and length.

    Identical texts go to the same shard. ``grown_shard`` is always null, because adding a shard to a byte-balanced
    layout requires rebuilding the tree.
    """
    content = coalesce("text", lit("")).cast("binary")
    docs = read_corpus(spark, data_dir, "documents").withColumns(
        {
            "size": (octet_length(content) + RECORD_OVERHEAD_BYTES).cast("long"),
            "text_crc32": crc32(content),
            "text_hash": xxhash64(content),
        }
    )
    dimensions = ["lang", "source", log1p("n_chars")]
    return assign_shards(
        docs.drop("text"), "size", dimensions, n_shards, group="text_hash"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def compute_language_model_scores(
    spark: SparkSession, data_dir: str, order: int = ORDER
) -> DataFrame:
    """Compute each document's log10 probability under a byte-level model and a word-level baseline.

    One seventh of the documents are held out from training.
    """
    scored_df = score_documents(
        read_corpus(spark, data_dir, "documents"), ~_is_held_out(folds=7), order
    )
    return scored_df.withColumn("learnt_from", ~col("learnt_from")).withColumnRenamed(
        "learnt_from", "held_out"
    )


def summarize_document_repetition(
    spark: SparkSession,
    data_dir: str,
    repetition: RepetitionConfig = DEFAULT_REPETITION_CONFIG,
) -> DataFrame:
    """Return each document's count of periodic word runs, its most repeated run and digests of the results."""
    return summarize_runs(find_runs(_read_document_texts(spark, data_dir), repetition))


def near_duplicate_components(
    spark: SparkSession, data_dir: str, trees: PathTreeConfig = DEFAULT_TREES
) -> DataFrame:
    """Group near duplicates into connected components using four-word shingles, and flag the one to keep in each."""
    return duplicate_components(read_corpus(spark, data_dir, "documents"), trees)


def embedding_clusters(
    spark: SparkSession, data_dir: str, kmeans: KMeansConfig = DEFAULT_KMEANS_CONFIG
) -> DataFrame:
    """Return each embedding's k-means cluster, squared distance, cluster and total inertia, and centroid digest."""
    clustering = cluster_vectors(read_corpus(spark, data_dir, "embeddings"), kmeans)
    serialized_centroids = (
        ",".join(map(str, centroid)) for centroid in clustering.centroids.tolist()
    )
    digests = lit(
        [hashlib.sha256(text.encode()).hexdigest() for text in serialized_centroids]
    ).cast("array<string>")
    return with_inertia(clustering.members).withColumn(
        "centroid_sha256", digests[col("cluster")]
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold (index 2). Uses CRC-32 so any tool can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
