"""DuckDB SQL equivalents of the generation plans that do not use sampling."""

from tuneprep.plans.chat_sql import GENERATION_PROMPTS, prompt_text
from tuneprep.plans.dataset_sql import TEST_PAIRS
from tuneprep.plans.scoring_sql import ALL_METRICS, SCORED_PAIRS, aggregate_per_run
from tuneprep.plans.tokens_sql import GENERATED_IDS, STOP_ID, tokenize_texts

_TEST_PROMPTS = (
    f"SELECT example_id, {prompt_text('instruction')} AS text FROM ({TEST_PAIRS})"
)

_GREEDY_ANSWERS_BY_MODEL = f"""
WITH RECURSIVE prompts AS (
    SELECT example_id, list(token_no ORDER BY start) AS ids
    FROM ({tokenize_texts(_TEST_PROMPTS, "example_id")})
    GROUP BY example_id
), steps AS (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM model_weights)) AS model_name, example_id, ids, 0 AS n_new
    FROM prompts
    UNION ALL
    SELECT s.model_name, example_id,
           ids || [list_min(
               [{{cost: 0 - (c.logit + c.repeat_weight * len([i FOR i IN ids IF i = c.token_no])), id: c.token_no}}
                FOR c IN candidates]
               || [{{cost: 0::DOUBLE, id: i::INT}}
                   FOR i IN range(len(candidates) + 1) IF NOT list_contains([c.token_no FOR c IN candidates], i)]
           ).id],
           n_new + 1
    FROM steps s JOIN model_weights w ON w.model_name = s.model_name AND prev_no = ids[-1]
    WHERE n_new = 0 OR (n_new < 256 AND ids[-1] <> {STOP_ID})
), answers AS (
    SELECT model_name, example_id, min(len(ids))::INT AS prompt_tokens,
           arg_max(ids[len(ids) - n_new + 1:], n_new) AS new_ids
    FROM steps
    GROUP BY ALL
)
SELECT model_name, example_id, prompt_tokens, new_ids,
       if(bool_or(token = '<|eot_id|>'), 'stop', 'length') AS finish_reason,
       string_agg(if(is_special, '', token), '' ORDER BY place) AS response
FROM (SELECT *, unnest(new_ids) AS token_no, generate_subscripts(new_ids, 1) AS place FROM answers)
JOIN token_vocab USING (token_no)
GROUP BY model_name, example_id, prompt_tokens, new_ids
"""

GREEDY_ANSWERS = f"SELECT * EXCLUDE (model_name) FROM ({_GREEDY_ANSWERS_BY_MODEL}) WHERE model_name = 'tuned'"

_MODELS_AS_RUNS = f"""
SELECT model_name AS run_id, example_id, response AS prediction, output AS reference, finish_reason
FROM ({_GREEDY_ANSWERS_BY_MODEL}) JOIN qa_pairs USING (example_id)
"""
_MODEL_METRICS = (
    f"count(*) FILTER (finish_reason = 'length') AS n_capped, {ALL_METRICS}"
)

MODEL_SCORECARDS = f"""
SELECT * RENAME (run_id AS model_name) FROM ({aggregate_per_run(_MODEL_METRICS, SCORED_PAIRS, _MODELS_AS_RUNS)})
"""

STOP_REPORT = f"""
SELECT run_id, count(*) AS n_generations, count(stop_place) AS n_stopped,
       count(*) FILTER (stop_place IS NULL AND n_new >= 256) AS n_capped,
       n_generations - n_stopped - n_capped AS n_failed,
       avg(coalesce(stop_place - 1, n_new)) FILTER (stop_place IS NOT NULL OR n_new >= 256) AS mean_answer_tokens
FROM (SELECT *, list_position(new_ids, {STOP_ID}) AS stop_place FROM ({GENERATED_IDS}))
JOIN (SELECT DISTINCT generation_id, run_id FROM raw_generations) USING (generation_id)
GROUP BY run_id
"""

_ACCEPTED_PROMPTS = f"{GENERATION_PROMPTS} WHERE prompt IS NOT NULL AND coalesce(max_new_tokens, 1) >= 1"

SHARED_PREFIXES = f"""
WITH prompts AS (
    SELECT request_id, list(token_no ORDER BY start) AS ids
    FROM ({tokenize_texts(_ACCEPTED_PROMPTS, "request_id")})
    GROUP BY request_id
), ordered AS (
    SELECT *, row_number() OVER in_order - 1 AS position, lag(ids) OVER in_order AS previous
    FROM prompts
    WINDOW in_order AS (ORDER BY ids, request_id)
)
SELECT request_id, position, len(ids)::INT AS prompt_tokens,
       coalesce(list_min([i FOR i IN range(len(ids)) IF ids[i + 1] IS DISTINCT FROM previous[i + 1]]), len(ids))::INT
           AS shared_tokens,
       prompt_tokens - shared_tokens AS fresh_tokens
FROM ordered
"""
