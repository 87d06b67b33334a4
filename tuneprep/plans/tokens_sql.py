"""DuckDB SQL equivalents of the tokenization plans."""

from tuneprep.plans.chat_sql import (
    CONVERSATION_TEXTS,
    GENERATION_PROMPTS,
    ORDERED_TURNS,
    TRAINING_TEXT,
    TRAINING_TEXTS,
    header,
    prompt_text,
    turn,
)
from tuneprep.plans.dataset_sql import COMPLETE_PAIRS

UNKNOWN_ID = "(SELECT token_no::INT FROM token_vocab WHERE token = '<|unk|>')"
STOP_ID = "(SELECT token_no::INT FROM token_vocab WHERE token = '<|eot_id|>')"


def tokenize_texts(texts_sql: str, key: str) -> str:
    """Build a query with one row per token of ``text``: key columns, ``start`` in code points and ``token_no``."""
    return rf"""
    WITH pieces AS (
        SELECT {key}, unnest(found) AS piece, generate_subscripts(found, 1) AS piece_no
        FROM (SELECT *, regexp_extract_all(text, '<\|[a-z_]+\|>| ?[\pL\pN]+|[^\pL\pN]') AS found FROM ({texts_sql}))
    ), parts AS (
        SELECT {key}, piece_no, unnest(spelling) AS part, generate_subscripts(spelling, 1) AS part_no
        FROM (SELECT *, if(token IS NULL, regexp_extract_all(piece, '(?s).'), [piece]) AS spelling
              FROM pieces LEFT JOIN token_vocab ON token = piece)
    )
    SELECT {key}, coalesce(token_no::INT, {UNKNOWN_ID}) AS token_no,
           (sum(length(part)) OVER (PARTITION BY {key} ORDER BY piece_no, part_no) - length(part))::INT AS start
    FROM parts LEFT JOIN token_vocab ON token = part
    """


def label_pairs(pairs_sql: str, key: str) -> str:
    """Build a query for each complete pair's split and untruncated ``input_ids``, ``labels`` and ``n_supervised``."""
    return f"""
    SELECT {key}, split, list(token_no ORDER BY start) AS input_ids,
           list(if(start >= answer_start, token_no, -100) ORDER BY start) AS labels,
           count(*) FILTER (start >= answer_start)::INT AS n_supervised
    FROM ({tokenize_texts(f"SELECT {key}, {TRAINING_TEXT} AS text FROM ({pairs_sql})", key)})
    JOIN (SELECT {key}, split, length({prompt_text("instruction")}) AS answer_start FROM ({pairs_sql})) USING ({key})
    GROUP BY {key}, split
    """


def label_and_truncate_pairs(pairs_sql: str, key: str) -> str:
    """Build a query that truncates the output of ``label_pairs`` to 1,024 tokens per example."""
    return f"""
    SELECT {key}, split, input_ids[:1024] AS input_ids, uncut.labels[:1024] AS labels,
           len(uncut.input_ids)::INT AS full_length, full_length > 1024 AS truncated,
           len([label FOR label IN uncut.labels[:1024] IF label <> -100])::INT AS n_supervised
    FROM ({label_pairs(pairs_sql, key)}) uncut
    """


TOKENIZED_TEXTS = f"""
SELECT example_id, input_ids, offsets, len(input_ids)::INT AS n_tokens
FROM qa_pairs
LEFT JOIN (SELECT example_id, list(token_no ORDER BY start) AS input_ids, list(start ORDER BY start) AS offsets
           FROM ({tokenize_texts(TRAINING_TEXTS, "example_id")})
           GROUP BY example_id) USING (example_id)
"""

LABELLED_EXAMPLES = (
    f"SELECT * EXCLUDE (split) FROM ({label_pairs(COMPLETE_PAIRS, 'example_id')})"
)

TRUNCATED_EXAMPLES = label_and_truncate_pairs(COMPLETE_PAIRS, "example_id")

LABELLED_CONVERSATIONS = f"""
WITH answers AS (
    SELECT conv_id,
           length('<|begin_of_text|>') + sum(length({turn("role", "text")})) OVER chat AS answer_end,
           length(text || '<|eot_id|>') AS answer_length
    FROM ({ORDERED_TURNS})
    WINDOW chat AS (PARTITION BY conv_id ORDER BY turn)
    QUALIFY role = 'assistant'
)
SELECT t.conv_id, list(token_no ORDER BY start)[:1024] AS input_ids,
       list(if(answer_end IS NULL, -100, token_no) ORDER BY start)[:1024] AS labels,
       len([label FOR label IN labels IF label <> -100])::INT AS n_supervised, count(*) > 1024 AS truncated
FROM ({tokenize_texts(CONVERSATION_TEXTS, "conv_id")}) t
LEFT JOIN answers a ON a.conv_id = t.conv_id AND start >= answer_end - answer_length AND start < answer_end
GROUP BY t.conv_id
"""

MARKER_CONFLICTS = f"""
WITH conflicts AS (
    SELECT example_id, {TRAINING_TEXT} AS text, length({prompt_text("instruction")}) AS answer_start,
           list_sum([len(string_split(instruction || ' ' || output, marker)) - 1 FOR marker IN markers]) AS n_markers
    FROM (SELECT *, (SELECT list(token) FROM token_vocab WHERE is_special) AS markers FROM ({COMPLETE_PAIRS}))
    WHERE n_markers > 0
), sections AS (
    SELECT *, left(text, start + length({header("'user'")})) AS in_sight,
           length(in_sight) - length(string_split(in_sight, {header("'user'")})[-1]) AS section_start
    FROM conflicts JOIN ({tokenize_texts("FROM conflicts", "example_id")}) USING (example_id)
)
SELECT example_id, n_markers::INT AS n_markers, count(*) FILTER (start >= answer_start)::INT AS n_supervised,
       count(*) FILTER (contains(text[section_start + 1:start], {header("'assistant'")}))::INT
           AS n_supervised_by_search
FROM sections
GROUP BY example_id, n_markers
"""

PADDED_PROMPTS = f"""
WITH prompts AS (
    SELECT request_id, (row_number() OVER (ORDER BY request_id) - 1) // 8 AS batch_no,
           list(token_no ORDER BY start) AS ids
    FROM ({tokenize_texts(GENERATION_PROMPTS, "request_id")})
    GROUP BY request_id
)
SELECT request_id, batch_no, (len(ids) + padding)::INT AS prompt_len,
       repeat([{STOP_ID}], padding) || ids AS input_ids,
       repeat([0], padding) || repeat([1], len(ids)) AS attention_mask
FROM (SELECT *, max(len(ids)) OVER (PARTITION BY batch_no) - len(ids) AS padding FROM prompts)
"""

PADDED_VALIDATION_EXAMPLES = f"""
WITH examples AS (
    SELECT example_id, (row_number() OVER (ORDER BY example_id) - 1) // 2 AS batch_no, input_ids AS ids, labels
    FROM ({TRUNCATED_EXAMPLES})
    WHERE split = 'validation'
)
SELECT example_id, batch_no, ids || repeat([{STOP_ID}], padding) AS input_ids,
       labels || repeat([-100], padding) AS labels,
       repeat([1], len(ids)) || repeat([0], padding) AS attention_mask
FROM (SELECT *, max(len(ids)) OVER (PARTITION BY batch_no) - len(ids) AS padding FROM examples)
"""

GENERATED_IDS = """
SELECT DISTINCT generation_id, if(prompt_len >= 0, output_ids[prompt_len::BIGINT + 1:], NULL) AS new_ids,
       len(new_ids)::INT AS n_new
FROM raw_generations
"""

DECODED_GENERATIONS = """
WITH generations AS (SELECT DISTINCT * FROM raw_generations),
decoded AS (
    SELECT generation_id, string_agg(token, '' ORDER BY place) AS everything, count(*) - count(token) AS invalid,
           string_agg(token, '' ORDER BY place) FILTER (place > prompt_len AND NOT is_special) AS answer
    FROM (SELECT *, unnest(output_ids) AS token_no, generate_subscripts(output_ids, 1) AS place FROM generations)
    LEFT JOIN token_vocab USING (token_no)
    GROUP BY generation_id
)
SELECT generation_id,
       if(output_ids IS NOT NULL AND prompt_len >= 0, coalesce(answer, ''), NULL) AS response,
       if(output_ids IS NOT NULL, coalesce(everything, ''), NULL) AS full_text,
       if(output_ids IS NOT NULL, coalesce(invalid, 0), NULL)::INT AS n_invalid
FROM generations LEFT JOIN decoded USING (generation_id)
"""

DECODED_EXAMPLES = f"""
SELECT example_id, string_agg(token, '' ORDER BY place) AS decoded,
       count(*) FILTER (token = '<|unk|>')::INT AS n_unknown, decoded = text AS lossless
FROM (SELECT example_id, unnest(input_ids) AS token_no, generate_subscripts(input_ids, 1) AS place
      FROM ({TRUNCATED_EXAMPLES}))
JOIN token_vocab USING (token_no)
JOIN ({TRAINING_TEXTS}) USING (example_id)
GROUP BY example_id, text
"""
