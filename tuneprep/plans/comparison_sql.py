"""DuckDB SQL equivalents of the comparison plans that do not use resampling."""

from tuneprep.plans.dataset_sql import FIRST_TEST_PAIRS, TEST_EXPOSURES, TEST_PAIRS
from tuneprep.plans.runs_sql import CHECKPOINT_LOSSES
from tuneprep.plans.scoring_sql import (
    ALIGNED_PREDICTIONS,
    ALL_METRICS,
    LEXICAL_METRICS,
    LEXICAL_PAIRS,
    ROUGE_L_SCORES,
    SCORECARDS,
    SCORED_PAIRS,
)
from tuneprep.plans.tokens_sql import tokenize_texts

_ANSWERED_PAIRS = f"""
SELECT * FROM ({ALIGNED_PREDICTIONS}) JOIN ({ROUGE_L_SCORES}) USING (run_id, example_id) WHERE NOT missing
"""

HEAD_TO_HEAD = f"""
WITH answered AS ({_ANSWERED_PAIRS})
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared, count(*) FILTER (a.f1 > b.f1) AS wins_a,
       count(*) FILTER (a.f1 < b.f1) AS wins_b, count(*) FILTER (a.f1 = b.f1) AS n_ties,
       avg(a.f1) AS mean_a, avg(b.f1) AS mean_b
FROM answered a JOIN answered b ON a.example_id = b.example_id AND a.run_id < b.run_id
GROUP BY ALL
"""

_LENGTH_BANDS = f"""
SELECT example_id,
       CASE WHEN n_tokens > 256 THEN 'over_limit' WHEN n_tokens > 128 THEN 'long'
            WHEN n_tokens > 64 THEN 'medium' ELSE 'short' END AS band
FROM ({TEST_PAIRS})
LEFT JOIN (SELECT example_id, count(*) AS n_tokens
           FROM ({tokenize_texts(f"SELECT example_id, output AS text FROM ({TEST_PAIRS})", "example_id")})
           GROUP BY example_id) USING (example_id)
"""

SCORES_BY_LENGTH = f"""
WITH pairs AS ({ALIGNED_PREDICTIONS})
SELECT run_id, band, count(*) AS n_pairs, {LEXICAL_METRICS}
FROM {LEXICAL_PAIRS} JOIN ({_LENGTH_BANDS}) USING (example_id)
GROUP BY run_id, band
"""

SCORES_BY_EXPOSURE = f"""
WITH exposures AS ({TEST_EXPOSURES}), pairs AS ({ALIGNED_PREDICTIONS})
SELECT run_id, seen, count(*) AS n_pairs, {LEXICAL_METRICS}
FROM {LEXICAL_PAIRS} JOIN exposures USING (example_id)
GROUP BY run_id, seen
"""

# Standard normal CDF at z, using a power series near zero and a continued fraction in the tails.
_NORMAL_CDF = """
if(abs(z) < 3, 0.5, (z > 0)::INT) + exp(-z * z / 2) / sqrt(2 * pi()) * if(
    abs(z) < 3,
    z * list_reduce(range(100, 0, -1)::DOUBLE[], lambda rest, k: 1 + rest * z * z / (2 * k + 1)),
    -sign(z) / list_reduce(range(300, 0, -1)::DOUBLE[], lambda rest, k: abs(z) + k / rest))
"""

SLICE_SIGNIFICANCE_TESTS = rf"""
WITH scored AS (
    SELECT run_id, f1, band, regexp_extract(instruction, '\p{{L}}+') AS first_word,
           if(regexp_matches(reference, '[0-9]'), 'yes', 'no') AS has_digit,
           if(contains(reference, chr(10)), 'yes', 'no') AS multiline
    FROM ({_ANSWERED_PAIRS}) JOIN qa_pairs USING (example_id) JOIN ({_LENGTH_BANDS}) USING (example_id)
), slices AS (
    SELECT run_id, band, first_word, has_digit, multiline, count(*) AS n_pairs, avg(f1) AS rougeL
    FROM scored
    GROUP BY run_id, CUBE (band, first_word, has_digit, multiline)
), standardised AS (
    SELECT slices.*, CASE WHEN n_pairs < n AND varies
                     THEN (rougeL - m) / (s * sqrt((n - n_pairs) / (n_pairs * (n - 1)))) END AS z
    FROM slices JOIN (SELECT run_id, count(*) AS n, avg(f1) AS m, stddev_pop(f1) AS s, min(f1) < max(f1) AS varies
                      FROM scored GROUP BY run_id) USING (run_id)
    WHERE n_pairs >= 5 AND 100 * n_pairs >= n
), ranked AS (
    SELECT *, p_value <= 0.05::DOUBLE * row_number() OVER (run ORDER BY p_value) / count(*) OVER run AS passes
    FROM (SELECT *, if(z IS NULL, 1, greatest({_NORMAL_CDF}, 1e-100)) AS p_value FROM standardised)
    WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, coalesce(band, '*') AS band, coalesce(first_word, '*') AS first_word,
       coalesce(has_digit, '*') AS has_digit, coalesce(multiline, '*') AS multiline, n_pairs, rougeL, p_value,
       bool_or(passes) OVER (PARTITION BY run_id ORDER BY p_value DESC) AS is_weak
FROM ranked
"""

LOWEST_SCORING_ANSWERS = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY f1, example_id)::INT AS place, example_id,
       f1 AS rougeL, instruction, reference, prediction
FROM ({_ANSWERED_PAIRS}) JOIN qa_pairs USING (example_id)
QUALIFY place <= 20
"""

SCORES_BY_SCOPE = f"""
WITH pairs AS ({ALIGNED_PREDICTIONS}), scopes AS (
    SELECT example_id, 'full' AS scope FROM ({TEST_PAIRS})
    UNION ALL
    SELECT example_id, 'head' FROM ({FIRST_TEST_PAIRS})
)
SELECT run_id, scope, count(*) AS n_pairs, count(*) FILTER (missing) AS n_missing, {ALL_METRICS}
FROM {SCORED_PAIRS} JOIN scopes USING (example_id)
GROUP BY run_id, scope
"""

LEADERBOARD = f"""
SELECT run_id, row_number() OVER (ORDER BY rougeL::DECIMAL(18, 13) DESC, run_id)::INT AS place,
       base_model, lora_rank, learning_rate, final_validation_loss, n_missing, bleu, rougeL, bertscore_f1
FROM ({SCORECARDS})
LEFT JOIN training_runs USING (run_id)
LEFT JOIN (SELECT run_id, arg_max(mean_loss, step) AS final_validation_loss
           FROM ({CHECKPOINT_LOSSES})
           GROUP BY run_id) USING (run_id)
"""
