"""Plans that score the runs' saved predictions against the test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneprep.functions.words import unicode_words
from tuneprep.jobs import evaluate, scores
from tuneprep.models.encoders import OnnxEncoder, TokenEncoder
from tuneprep.operators import alignment, metrics
from tuneprep.operators.alignment import PAIR_KEY
from tuneprep.operators.relational import content_digest
from tuneprep.plans.inputs import InputTables, get_output_store
from tuneprep.sources.tables import list_table_files

BY_RUN = ("run_id",)


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every gold answer to each run's latest prediction, flagging missing predictions."""
    return (
        InputTables(spark, data_dir)
        .aligned()
        .select(*PAIR_KEY, "prediction_id", "prediction", "reference", "missing")
    )


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's coverage before scoring: prediction counts by status and unanswered test questions."""
    inputs = InputTables(spark, data_dir)
    return alignment.prediction_coverage(inputs.gold(), inputs.table("run_predictions"))


def bleu_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-pair n-gram matches, totals and lengths, which can be aggregated into BLEU for any group."""
    stats = metrics.bleu_stats(InputTables(spark, data_dir).aligned())
    return stats.select(
        *PAIR_KEY, "prediction_len", "reference_len", "matches", "totals"
    )


def corpus_bleu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's corpus BLEU with its four n-gram precisions and its brevity penalty."""
    return metrics.corpus_bleu(InputTables(spark, data_dir).aligned(), BY_RUN)


def rouge_n_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-1 and ROUGE-2 precision, recall and F1 for every pair."""
    scored = metrics.rouge_n(InputTables(spark, data_dir).aligned())
    return scored.select(*PAIR_KEY, "n", "overlap", "precision", "recall", "f1")


def rouge_l_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROUGE-L precision, recall and F1 for every pair."""
    scored = metrics.rouge_l(InputTables(spark, data_dir).aligned())
    return scored.select(*PAIR_KEY, "lcs_length", "precision", "recall", "f1")


def rouge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean F1 per run and ROUGE variant."""
    return metrics.rouge_summary(InputTables(spark, data_dir).aligned(), BY_RUN)


def rouge_unicode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROUGE with Unicode-aware tokenization, since the ASCII default splits Turkish words."""
    return metrics.rouge_summary(
        InputTables(spark, data_dir).aligned(), BY_RUN, unicode_words
    )


def bertscore_pairs(
    spark: SparkSession,
    data_dir: str,
    encoder: TokenEncoder | None = None,
    encoder_dir: str | None = None,
) -> DataFrame:
    """Compute per-pair BERTScore by greedy cosine matching, using the vocabulary's static embeddings by default.

    ``encoder_dir`` points to a pretrained encoder that produces contextual embeddings; see ``OnnxEncoder``.
    """
    inputs = InputTables(spark, data_dir)
    scored = metrics.bertscore(
        inputs.aligned(), _resolve_encoder(inputs, encoder, encoder_dir)
    )
    return scored.select(*PAIR_KEY, *metrics.BERTSCORE_METRICS).toDF(
        *PAIR_KEY, "precision", "recall", "f1"
    )


def bertscore_summary(
    spark: SparkSession,
    data_dir: str,
    encoder: TokenEncoder | None = None,
    encoder_dir: str | None = None,
) -> DataFrame:
    """Compute each run's mean BERTScore precision, recall and F1."""
    inputs = InputTables(spark, data_dir)
    return metrics.bertscore_summary(
        inputs.aligned(), _resolve_encoder(inputs, encoder, encoder_dir), BY_RUN
    )


def _resolve_encoder(
    inputs: InputTables, encoder: TokenEncoder | None, encoder_dir: str | None
) -> TokenEncoder:
    return OnnxEncoder(encoder_dir) if encoder_dir else encoder or inputs.encoder()


def upsert_pair_scores(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Score the predictions in ``data_dir`` as one batch and upsert them into the per-pair ROUGE score table."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "pair-scores")
    scores.pin_gold(
        inputs.gold(),
        store,
        source=content_digest(list_table_files(spark, data_dir, "qa_pairs")),
    )
    scores.upsert_pair_scores(inputs.table("run_predictions"), store)
    return store.read(scores.PAIR_SCORES)


def evaluate_saved_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every run against the whole test split and write one seven-metric scorecard per run."""
    inputs = InputTables(spark, data_dir, checked=True)
    store = get_output_store(spark, output, "scorecards")
    return evaluate.evaluate_runs(
        inputs.gold(), inputs.table("run_predictions"), inputs.encoder(), store
    )


def scorecard_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each run's scorecard to long format for charting, with one labelled row per metric."""
    inputs = InputTables(spark, data_dir)
    scorecards = evaluate.compute_run_scorecards(
        inputs.gold(), inputs.table("run_predictions"), inputs.encoder()
    )
    return metrics.scorecard_long(scorecards, BY_RUN)
