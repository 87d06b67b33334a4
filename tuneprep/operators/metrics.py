"""BLEU, ROUGE and BERTScore for rows with a ``prediction`` and its gold ``reference``.

Each metric is first reduced to a few additive statistics per row. A summary then needs only one partial
aggregation on the ``by`` columns, and no text is shuffled for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tuneprep.functions.overlap import embedding_overlap, word_overlap
from tuneprep.functions.sql import aliased_exprs, with_formulas
from tuneprep.functions.words import WordTokenizer, ascii_words, bleu_words
from tuneprep.models.encoders import TokenEncoder
from tuneprep.runtime import broadcast_model

BLEU_ORDERS = (1, 2, 3, 4)
BLEU_MATCHES = tuple(f"matches_{n}" for n in BLEU_ORDERS)
BLEU_TOTALS = tuple(f"total_{n}" for n in BLEU_ORDERS)
BLEU_PRECISIONS = tuple(f"precision_{n}" for n in BLEU_ORDERS)
BLEU_COUNTS = ("prediction_len", "reference_len", *BLEU_MATCHES, *BLEU_TOTALS)

# Scorecard metrics, in reporting order.
ROUGE_METRICS = ("rouge1", "rouge2", "rougeL")
BERTSCORE_METRICS = ("bertscore_precision", "bertscore_recall", "bertscore_f1")
METRICS = ("bleu", *ROUGE_METRICS, *BERTSCORE_METRICS)

# Sum scores as decimals so totals are independent of row order and can be re-aggregated exactly.
EXACT_SUM_TYPE = "decimal(38, 18)"


def _ratio(part: str, whole: str) -> str:
    """Build SQL for ``part / whole``, with 0 / 0 as 0. Divides once, so equal fractions give equal doubles."""
    return f"if({part} = 0, 0D, ({part}) / ({whole}))"


def _match_count_sql(n: int) -> str:
    return f"_overlap.matches[{n - 1}]"


def _ngram_count_sql(side: str, n: int) -> str:
    return f"greatest(_overlap.{side}_len - {n - 1}, 0)"


def _rouge_formulas(overlap_sql: str, n: int = 1) -> dict[str, str]:
    prediction_count = _ngram_count_sql("prediction", n)
    reference_count = _ngram_count_sql("reference", n)
    return {
        "precision": _ratio(overlap_sql, prediction_count),
        "recall": _ratio(overlap_sql, reference_count),
        "f1": _ratio(f"2 * {overlap_sql}", f"{prediction_count} + {reference_count}"),
    }


def _with_overlap_metrics(
    pairs: DataFrame,
    tokenizer: WordTokenizer,
    max_order: int,
    lcs: bool,
    **formulas: str,
) -> DataFrame:
    overlap_df = pairs.withColumn(
        "_overlap", word_overlap("prediction", "reference", tokenizer, max_order, lcs)
    )
    return with_formulas(overlap_df, **formulas).drop("_overlap")


def bleu_counts(pairs: DataFrame) -> DataFrame:
    """Add the ``BLEU_COUNTS`` columns, which can be summed to compute BLEU for any group (Papineni et al., 2002)."""
    count_exprs = {
        "prediction_len": "_overlap.prediction_len",
        "reference_len": "_overlap.reference_len",
        **{name: _match_count_sql(n) for name, n in zip(BLEU_MATCHES, BLEU_ORDERS)},
        **{
            name: _ngram_count_sql("prediction", n)
            for name, n in zip(BLEU_TOTALS, BLEU_ORDERS)
        },
    }
    return _with_overlap_metrics(
        pairs, bleu_words, max(BLEU_ORDERS), lcs=False, **count_exprs
    )


def bleu_stats(pairs: DataFrame) -> DataFrame:
    """Add both text lengths, plus arrays of clipped ``matches`` and ``totals`` with one entry per n-gram order."""
    array_exprs = {
        "matches": f"array({', '.join(BLEU_MATCHES)})",
        "totals": f"array({', '.join(BLEU_TOTALS)})",
    }
    return with_formulas(bleu_counts(pairs), **array_exprs).drop(
        *BLEU_MATCHES, *BLEU_TOTALS
    )


def rouge_n(
    pairs: DataFrame,
    orders: Sequence[int] = (1, 2),
    tokenizer: WordTokenizer = ascii_words,
) -> DataFrame:
    """Return one row per pair and order ``n``, with the n-gram ``overlap``, ``precision``, ``recall`` and ``f1``."""

    def build_score_struct(n: int) -> str:
        fields = {
            "n": n,
            "overlap": _match_count_sql(n),
            **_rouge_formulas(_match_count_sql(n), n),
        }
        return f"struct({', '.join(f'{formula} AS {name}' for name, formula in fields.items())})"

    score_structs = {f"_order_{n}": build_score_struct(n) for n in orders}
    scored_df = _with_overlap_metrics(
        pairs, tokenizer, max(orders), lcs=False, **score_structs
    )
    return scored_df.selectExpr("*", f"inline(array({', '.join(score_structs)}))").drop(
        *score_structs
    )


def rouge_l(pairs: DataFrame, tokenizer: WordTokenizer = ascii_words) -> DataFrame:
    """Add ``lcs_length`` (longest common subsequence) and the ROUGE-L ``precision``, ``recall`` and ``f1``."""
    lcs_sql = "_overlap.lcs_length"
    return _with_overlap_metrics(
        pairs, tokenizer, 1, lcs=True, lcs_length=lcs_sql, **_rouge_formulas(lcs_sql)
    )


def rouge_f1(pairs: DataFrame, tokenizer: WordTokenizer = ascii_words) -> DataFrame:
    """Add the ``rouge1``, ``rouge2`` and ``rougeL`` F1 scores (Lin, 2004), tokenizing each text only once."""
    f1_exprs = {
        "rouge1": _rouge_formulas(_match_count_sql(1), 1)["f1"],
        "rouge2": _rouge_formulas(_match_count_sql(2), 2)["f1"],
        "rougeL": _rouge_formulas("_overlap.lcs_length")["f1"],
    }
    return _with_overlap_metrics(pairs, tokenizer, 2, lcs=True, **f1_exprs)


def bertscore(pairs: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Add the ``BERTSCORE_METRICS`` columns (Zhang et al., 2020), without weighting or rescaling."""
    broadcast_encoder = broadcast_model(pairs.sparkSession, encoder)
    return with_formulas(
        pairs.withColumn(
            "_best", embedding_overlap("prediction", "reference", broadcast_encoder)
        ),
        bertscore_precision="_best.precision",
        bertscore_recall="_best.recall",
        bertscore_f1="coalesce(try_divide(2 * _best.precision * _best.recall, _best.precision + _best.recall), 0D)",
    ).drop("_best")


def pair_scores(pairs: DataFrame, encoder: TokenEncoder | None = None) -> DataFrame:
    """Add the per-pair counts and scores that a scorecard aggregates. BERTScore is skipped without an encoder."""
    lexical_df = rouge_f1(bleu_counts(pairs))
    return lexical_df if encoder is None else bertscore(lexical_df, encoder)


def aggregate_scores(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    weight: str = "1",
    **count_conditions: str,
) -> DataFrame:
    """Return ``n_pairs`` and exact sums of the available score columns for each group.

    Each pair is weighted by ``weight``, so -1 retracts it from a total. Each extra keyword argument adds a count
    of the pairs that match its SQL condition.
    """
    conditions = {"n_pairs": "true", **count_conditions}
    agg_exprs = {
        **{
            name: f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0)"
            for name, condition in conditions.items()
        },
        **{
            name: f"sum({weight} * {name})"
            for name in BLEU_COUNTS
            if name in scored_df.columns
        },
        **{
            f"{name}_sum": f"sum(CAST({weight} * {name} AS {EXACT_SUM_TYPE}))"
            for name in METRICS
            if name in scored_df.columns
        },
    }
    return scored_df.groupBy(*by).agg(*aliased_exprs(**agg_exprs))


def with_bleu(totals_df: DataFrame) -> DataFrame:
    """Add the four n-gram precisions, ``brevity_penalty`` and unsmoothed ``bleu`` from summed ``BLEU_COUNTS``."""
    components_df = with_formulas(
        totals_df,
        **dict(zip(BLEU_PRECISIONS, map(_ratio, BLEU_MATCHES, BLEU_TOTALS))),
        brevity_penalty="""CASE WHEN prediction_len = 0 THEN 0D
                                WHEN prediction_len > reference_len THEN 1D
                                ELSE exp(1 - reference_len / prediction_len) END""",
    )
    return with_formulas(
        components_df,
        bleu=f"brevity_penalty * pow({' * '.join(BLEU_PRECISIONS)}, 1 / {len(BLEU_ORDERS)})",
    )


def with_mean_scores(totals_df: DataFrame) -> DataFrame:
    """Add the per-pair mean of each summed score."""
    metric_names = [name for name in METRICS if f"{name}_sum" in totals_df.columns]
    return with_formulas(
        totals_df, **{name: f"double({name}_sum) / n_pairs" for name in metric_names}
    )


def corpus_bleu(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return BLEU and its components per group, computed from corpus sums rather than averaged over pairs."""
    bleu_df = with_bleu(aggregate_scores(bleu_counts(pairs), by))
    return bleu_df.select(
        *by,
        "prediction_len",
        "reference_len",
        *BLEU_PRECISIONS,
        "brevity_penalty",
        "bleu",
    )


def rouge_summary(
    pairs: DataFrame, by: Sequence[str] = (), tokenizer: WordTokenizer = ascii_words
) -> DataFrame:
    """Return the mean F1 of each ROUGE variant per group."""
    return with_mean_scores(aggregate_scores(rouge_f1(pairs, tokenizer), by)).select(
        *by, "n_pairs", *ROUGE_METRICS
    )


def bertscore_summary(
    pairs: DataFrame, encoder: TokenEncoder, by: Sequence[str] = ()
) -> DataFrame:
    """Return BERTScore precision, recall and F1 per group, each averaged independently."""
    return with_mean_scores(aggregate_scores(bertscore(pairs, encoder), by)).select(
        *by, "n_pairs", *BERTSCORE_METRICS
    )


def summarize_scores(
    scored_df: DataFrame, by: Sequence[str] = (), **count_conditions: str
) -> DataFrame:
    """Aggregate ``pair_scores`` rows into one scorecard per group. Each extra keyword adds a conditional count."""
    scorecards_df = with_bleu(
        with_mean_scores(aggregate_scores(scored_df, by, **count_conditions))
    )
    return scorecards_df.select(
        *by,
        "n_pairs",
        *count_conditions,
        *(name for name in METRICS if name in scorecards_df.columns),
    )


def scorecard(
    pairs: DataFrame,
    encoder: TokenEncoder | None = None,
    by: Sequence[str] = (),
    **count_conditions: str,
) -> DataFrame:
    """Compute all metrics in a single pass, returning one row per group. Empty input gives null scores."""
    return summarize_scores(pair_scores(pairs, encoder), by, **count_conditions)


def scorecard_long(scorecards_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot scorecards for charting: one row per ``metric`` with its order, value and four-decimal label."""
    metric_structs = [
        f"struct('{name}' AS metric, {order} AS metric_order, {name} AS value)"
        for order, name in enumerate(METRICS, 1)
        if name in scorecards_df.columns
    ]
    long_df = scorecards_df.selectExpr(
        *by, f"inline(array({', '.join(metric_structs)}))"
    )
    return with_formulas(long_df, label="string(CAST(value AS decimal(9, 4)))")
