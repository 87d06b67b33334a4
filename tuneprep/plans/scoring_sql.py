"""DuckDB SQL equivalents of the scoring plans.

The per-pair queries read a table ``pairs`` with ``run_id``, ``example_id``, ``prediction`` and ``reference``.
"""

from tuneprep.plans.chat_sql import WHITE_SPACE
from tuneprep.plans.dataset_sql import TEST_PAIRS
from tuneprep.plans.tokens_sql import tokenize_texts

LATEST_ATTEMPTS = """
SELECT DISTINCT ON (run_id, example_id) * FROM run_predictions ORDER BY generated_at DESC, prediction_id DESC
"""

ALIGNED_PREDICTIONS = f"""
SELECT run_id, example_id, prediction_id, coalesce(a.prediction, '') AS prediction, output AS reference,
       a.prediction IS NULL AS missing
FROM (SELECT *, unnest((SELECT list(DISTINCT run_id) FROM run_predictions)) AS run_id FROM ({TEST_PAIRS}))
LEFT JOIN ({LATEST_ATTEMPTS}) a USING (run_id, example_id)
"""

ATTEMPTED_PAIRS = f"""
SELECT run_id, example_id, prediction_id, generated_at, coalesce(prediction, '') AS prediction, output AS reference
FROM ({LATEST_ATTEMPTS}) JOIN ({TEST_PAIRS}) USING (example_id)
"""

PREDICTION_COVERAGE = f"""
WITH attempts AS (
    SELECT *, count(*) AS copies, example_id IN (SELECT example_id FROM ({TEST_PAIRS})) AS is_gold,
           prediction_id IN (SELECT prediction_id FROM ({LATEST_ATTEMPTS})) AS wins
    FROM run_predictions
    GROUP BY ALL
)
SELECT run_id, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (NOT is_gold) AS n_stray, count(*) FILTER (is_gold AND NOT wins) AS n_superseded,
       count(*) FILTER (is_gold AND wins AND prediction IS NULL) AS n_null,
       count(prediction) FILTER (is_gold AND wins) AS n_answered,
       (SELECT count(*) FROM ({TEST_PAIRS})) - count(DISTINCT example_id) FILTER (is_gold) AS n_absent
FROM attempts
GROUP BY run_id
"""


def over(pairs_sql: str, query: str) -> str:
    """Wrap ``query`` with a ``pairs`` CTE defined by ``pairs_sql``."""
    return f"WITH pairs AS ({pairs_sql}) SELECT * FROM ({query})"


def _bleu_words(text_expr: str) -> str:
    return rf"""
    (' ' || ({text_expr}).replace('<skipped>', '').replace('-' || chr(10), '').replace(chr(10), ' ')
            .replace('&quot;', '"').replace('&amp;', '&').replace('&lt;', '<').replace('&gt;', '>') || ' ')
    .regexp_replace('[^[:^punct:]'',.-]', ' \0 ', 'g')
    .regexp_replace('([^0-9])([.,])', '\1 \2 ', 'g')
    .regexp_replace('([.,])([^0-9])', ' \1 \2', 'g')
    .regexp_replace('([0-9])(-)', '\1 \2 ', 'g')
    .regexp_split_to_array('{WHITE_SPACE}')
    .list_filter(lambda word: word <> '')
    """


def _rouge_words(pattern: str) -> str:
    """Build a query that tokenizes the prediction and reference into lowercase word lists ``p`` and ``r``.

    Dotted capital I and final sigma are replaced first because DuckDB's ``lower`` does not special-case them.
    """
    prediction_words, reference_words = (
        rf"""({column}).replace('İ', 'i' || chr(775)).regexp_replace('(\pL)Σ(\PL|$)', '\1ς\2', 'g')
             .lower().regexp_extract_all('{pattern}')"""
        for column in ("prediction", "reference")
    )
    return f"SELECT run_id, example_id, {prediction_words} AS p, {reference_words} AS r FROM pairs"


def _n_gram_overlaps(words_sql: str, max_order: int) -> str:
    """Build a query for the clipped ``overlap`` and n-gram counts ``n_p`` and ``n_r`` per pair and order ``n``."""
    return f"""
    WITH orders AS (SELECT *, unnest(range(1, {max_order} + 1))::INT AS n FROM ({words_sql})),
    grams AS (
        SELECT run_id, example_id, n, 1 AS in_p, unnest([p[i:i + n - 1] FOR i IN range(1, len(p) - n + 2)]) AS gram
        FROM orders
        UNION ALL
        SELECT run_id, example_id, n, 0, unnest([r[i:i + n - 1] FOR i IN range(1, len(r) - n + 2)]) FROM orders
    ), clipped AS (
        SELECT run_id, example_id, n, least(sum(in_p), sum(1 - in_p)) AS hits
        FROM grams
        GROUP BY run_id, example_id, n, gram
    )
    SELECT run_id, example_id, n, n_p, n_r, coalesce(sum(hits), 0)::BIGINT AS overlap
    FROM (SELECT run_id, example_id, n, greatest(len(p) - n + 1, 0) AS n_p, greatest(len(r) - n + 1, 0) AS n_r
          FROM orders)
    LEFT JOIN clipped USING (run_id, example_id, n)
    GROUP BY ALL
    """


def _subsequence_overlaps(words_sql: str) -> str:
    """Build a query for the length of each pair's longest common subsequence.

    It is computed as the longest increasing subsequence of match positions (Hunt and Szymanski, 1977).
    """
    return f"""
    WITH places AS (
        SELECT run_id, example_id, list([j] ORDER BY i, j DESC) AS matches
        FROM (SELECT run_id, example_id, unnest(p) AS word, generate_subscripts(p, 1) AS i FROM ({words_sql}))
        JOIN (SELECT run_id, example_id, unnest(r) AS word, generate_subscripts(r, 1) AS j FROM ({words_sql}))
        USING (run_id, example_id, word)
        GROUP BY ALL
    )
    SELECT run_id, example_id, len(p) AS n_p, len(r) AS n_r,
           coalesce(len(list_reduce(matches, lambda tails, place:
               [t FOR t IN tails IF t < place[1]] || place || [t FOR t IN tails IF t >= place[1]][2:])), 0) AS overlap
    FROM ({words_sql}) LEFT JOIN places USING (run_id, example_id)
    """


_ASCII_WORDS = _rouge_words("[a-z0-9]+")
_F1 = "if(overlap = 0, 0, 2 * overlap / (n_p + n_r))"
_SCORES = f"if(overlap = 0, 0, overlap / n_p) AS precision, if(overlap = 0, 0, overlap / n_r) AS recall, {_F1} AS f1"


def _rouge_f1(words_sql: str) -> str:
    return f"""
    SELECT run_id, example_id, rouge1, rouge2, {_F1} AS rougeL
    FROM (SELECT run_id, example_id, max({_F1}) FILTER (n = 1) AS rouge1, max({_F1}) FILTER (n = 2) AS rouge2
          FROM ({_n_gram_overlaps(words_sql, 2)})
          GROUP BY ALL)
    JOIN ({_subsequence_overlaps(words_sql)}) USING (run_id, example_id)
    """


_BLEU_WORDS = f"SELECT run_id, example_id, {_bleu_words('prediction')} AS p, {_bleu_words('reference')} AS r FROM pairs"

PAIR_BLEU = f"""
SELECT run_id, example_id, max(n_p) AS prediction_len, max(n_r) AS reference_len,
       list(overlap ORDER BY n) AS matches, list(n_p ORDER BY n) AS totals
FROM ({_n_gram_overlaps(_BLEU_WORDS, 4)})
GROUP BY ALL
"""

PAIR_ROUGE = _rouge_f1(_ASCII_WORDS)

_SIDES = "SELECT run_id, example_id, unnest(['p', 'r']) AS side, unnest([prediction, reference]) AS text FROM pairs"

PAIR_BERTSCORE = f"""
WITH vectors AS (
    SELECT run_id, example_id, side, token_no, embedding::DOUBLE[] AS vector, count(*) AS repeats
    FROM ({tokenize_texts(_SIDES, "run_id, example_id, side")}) JOIN token_vocab USING (token_no)
    WHERE NOT is_special
    GROUP BY ALL
), best AS (
    SELECT run_id, example_id, a.side, a.token_no, a.repeats, max(list_cosine_similarity(a.vector, b.vector)) AS cosine
    FROM vectors a JOIN vectors b USING (run_id, example_id)
    WHERE a.side <> b.side
    GROUP BY ALL
)
SELECT run_id, example_id,
       coalesce(sum(repeats * cosine) FILTER (side = 'p') / sum(repeats) FILTER (side = 'p'), 0) AS precision,
       coalesce(sum(repeats * cosine) FILTER (side = 'r') / sum(repeats) FILTER (side = 'r'), 0) AS recall,
       if(precision + recall = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
FROM pairs LEFT JOIN best USING (run_id, example_id)
GROUP BY run_id, example_id
"""

LEXICAL_PAIRS = f"pairs JOIN ({PAIR_BLEU}) USING (run_id, example_id) JOIN ({PAIR_ROUGE}) USING (run_id, example_id)"
SCORED_PAIRS = f"{LEXICAL_PAIRS} JOIN ({PAIR_BERTSCORE}) USING (run_id, example_id)"

_PRECISIONS = [
    f"coalesce(sum(matches[{n}]) / nullif(sum(totals[{n}]), 0), 0)"
    for n in (1, 2, 3, 4)
]
_BREVITY_PENALTY = "if(sum(prediction_len) = 0, 0, least(1, exp(1 - sum(reference_len) / sum(prediction_len))))"
_BLEU = f"{_BREVITY_PENALTY} * sqrt(sqrt({' * '.join(_PRECISIONS)})) AS bleu"
_ROUGE_MEANS = "avg(rouge1) AS rouge1, avg(rouge2) AS rouge2, avg(rougeL) AS rougeL"
_BERTSCORE_MEANS = "avg(precision) AS bertscore_precision, avg(recall) AS bertscore_recall, avg(f1) AS bertscore_f1"

LEXICAL_METRICS = f"{_BLEU}, {_ROUGE_MEANS}"
ALL_METRICS = f"{LEXICAL_METRICS}, {_BERTSCORE_MEANS}"


def aggregate_per_run(
    aggregates: str, source: str, pairs_sql: str = ALIGNED_PREDICTIONS
) -> str:
    return over(
        pairs_sql,
        f"SELECT run_id, count(*) AS n_pairs, {aggregates} FROM {source} GROUP BY run_id",
    )


BLEU_STATS = over(ALIGNED_PREDICTIONS, PAIR_BLEU)

CORPUS_BLEU = f"""
SELECT run_id, sum(prediction_len)::BIGINT AS prediction_len, sum(reference_len)::BIGINT AS reference_len,
       {", ".join(f"{expr} AS precision_{n}" for n, expr in enumerate(_PRECISIONS, 1))},
       {_BREVITY_PENALTY} AS brevity_penalty, {_BLEU}
FROM ({BLEU_STATS})
GROUP BY run_id
"""

ROUGE_N_SCORES = over(
    ALIGNED_PREDICTIONS,
    f"SELECT run_id, example_id, n, overlap, {_SCORES} FROM ({_n_gram_overlaps(_ASCII_WORDS, 2)})",
)

ROUGE_L_SCORES = over(
    ALIGNED_PREDICTIONS,
    f"SELECT run_id, example_id, overlap AS lcs_length, {_SCORES} FROM ({_subsequence_overlaps(_ASCII_WORDS)})",
)

ROUGE_MEANS = aggregate_per_run(_ROUGE_MEANS, f"({PAIR_ROUGE})")

WHOLE_WORD_ROUGE_MEANS = aggregate_per_run(
    _ROUGE_MEANS, "(" + _rouge_f1(_rouge_words(r"[\pL\pM\pN]+")) + ")"
)

BERTSCORES = over(ALIGNED_PREDICTIONS, PAIR_BERTSCORE)

BERTSCORE_MEANS = aggregate_per_run(_BERTSCORE_MEANS, f"({PAIR_BERTSCORE})")

SCORECARDS = aggregate_per_run(
    f"count(*) FILTER (missing) AS n_missing, {ALL_METRICS}", SCORED_PAIRS
)

CHART_DATA = f"""
SELECT *, printf('%.4f', value) AS label
FROM (SELECT run_id,
             unnest(['bleu', 'rouge1', 'rouge2', 'rougeL', 'bertscore_precision', 'bertscore_recall',
                     'bertscore_f1']) AS metric,
             unnest(range(1, 8))::INT AS metric_order,
             unnest([bleu, rouge1, rouge2, rougeL, bertscore_precision, bertscore_recall, bertscore_f1]) AS value
      FROM ({SCORECARDS}))
"""
