"""DuckDB reference queries for the training plans whose results are uniquely determined."""

from tuneprep.plans.tokens_sql import TRUNCATED_EXAMPLES

_EXAMPLE_TOKENS = f"""
SELECT example_id, split, unnest(input_ids) AS token_no, unnest(labels) AS label,
       generate_subscripts(input_ids, 1) AS place
FROM ({TRUNCATED_EXAMPLES})
"""

CONCATENATED_PACKS = f"""
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY example_id, place) - 1) // 1024 AS pack_id
    FROM ({_EXAMPLE_TOKENS})
    WHERE split IN ('train', 'validation')
), members AS (
    SELECT split, pack_id, example_id, count(*)::INT AS n_tokens,
           list(token_no ORDER BY place) AS ids, list(label ORDER BY place) AS member_labels
    FROM placed
    GROUP BY ALL
)
SELECT split, pack_id, list(example_id ORDER BY example_id) AS example_ids,
       list(n_tokens ORDER BY example_id) AS seq_lengths,
       flatten(list(ids ORDER BY example_id)) AS input_ids,
       flatten(list(member_labels ORDER BY example_id)) AS labels,
       flatten(list(range(n_tokens) ORDER BY example_id))::INT[] AS position_ids
FROM members
GROUP BY split, pack_id
"""

VALIDATION_LOSSES = f"""
WITH held_out AS (
    SELECT *, lag(token_no) OVER (PARTITION BY example_id ORDER BY place) AS prev_no,
           row_number() OVER (PARTITION BY example_id, token_no ORDER BY place) AS occurrence
    FROM ({_EXAMPLE_TOKENS})
    WHERE split = 'validation'
), options AS (
    SELECT model_name, example_id, place, label, unnest(candidates, recursive := true)
    FROM held_out JOIN model_weights USING (prev_no)
    WHERE label <> -100
), scores AS (
    SELECT o.*, logit + repeat_weight * coalesce(occurrence, 0) AS score
    FROM options o
    ASOF LEFT JOIN held_out h ON h.example_id = o.example_id AND h.token_no = o.token_no AND h.place < o.place
), losses AS (
    SELECT model_name,
           ln(sum(exp(score)) + (SELECT count(*) FROM token_vocab) - count(*))
           - sum(if(token_no = label, score, 0)) AS loss
    FROM scores
    GROUP BY model_name, example_id, place
)
SELECT model_name, (SELECT count(DISTINCT example_id) FROM held_out) AS n_examples, count(loss) AS n_tokens,
       coalesce(sum(loss), 0) AS loss_sum, avg(loss) AS mean_loss
FROM (SELECT DISTINCT model_name FROM model_weights) LEFT JOIN losses USING (model_name)
GROUP BY model_name
"""
