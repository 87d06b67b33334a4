"""DuckDB SQL equivalents of the dataset plans."""

from tuneprep.plans.chat_sql import ORDERED_TURNS, TRAINING_TEXT

# DuckDB's JSON parser accepts trailing commas, NaN and infinity, so reject them explicitly outside string literals.
VALIDATED_LINES = r"""
WITH lines AS (
    SELECT DISTINCT line_id, line,
           nullif(regexp_extract(file_path, '(^|/)(train|validation|test)-[^/]*$', 2), '') AS split,
           CASE WHEN regexp_matches(line, '^[ \t\r\n]*\{') AND json_valid(line)
                 AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN line END AS object
    FROM dataset_lines
), fields AS (
    SELECT line_id,
           arg_max_null(if(type = 'VARCHAR', value ->> '$', NULL), id) FILTER (key = 'instruction') AS instruction,
           arg_max_null(if(type = 'VARCHAR', value ->> '$', NULL), id) FILTER (key = 'output') AS output
    FROM lines, json_each(object)
    GROUP BY line_id
)
SELECT line_id, split,
       CASE WHEN split IS NULL THEN 'unknown_split'
            WHEN line IS NULL OR regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
            WHEN object IS NULL THEN 'malformed'
            WHEN instruction IS NULL OR output IS NULL THEN 'bad_field'
            ELSE 'ok' END AS status,
       if(status = 'ok', instruction, NULL) AS instruction,
       if(status = 'ok', output, NULL) AS output
FROM lines LEFT JOIN fields USING (line_id)
"""

SPLIT_SIZES = """
SELECT split, count(*) AS n_rows, count(*) / (SELECT count(*) FROM qa_pairs) AS share,
       count(*) FILTER (instruction || output IS NULL) AS n_null,
       count(*) FILTER (length(instruction) * length(output) = 0) AS n_empty
FROM qa_pairs
GROUP BY split
"""

COMPLETE_PAIRS = (
    "SELECT * FROM qa_pairs WHERE instruction IS NOT NULL AND output IS NOT NULL"
)

TEST_PAIRS = f"{COMPLETE_PAIRS} AND split = 'test'"

FIRST_TEST_PAIRS = f"""
SELECT example_id, row_number() OVER (ORDER BY example_id) - 1 AS position, instruction, output
FROM ({TEST_PAIRS})
QUALIFY position < 500
"""

SPOT_CHECK_ROWS = f"""
SELECT split, row_number() OVER (PARTITION BY split ORDER BY example_id) - 1 AS position,
       example_id, instruction, output, {TRAINING_TEXT} AS text
FROM qa_pairs
QUALIFY position IN (0, 5)
"""

FORMATTED_PAIRS = (
    f"SELECT *, {TRAINING_TEXT} AS text, length(text) AS n_chars FROM qa_pairs"
)

CONVERSATION_PAIRS = f"""
SELECT conv_id, turn, text AS instruction, lead(text) OVER chat AS output
FROM ({ORDERED_TURNS})
WINDOW chat AS (PARTITION BY conv_id ORDER BY turn)
QUALIFY role = 'user' AND lead(role) OVER chat = 'assistant'
"""


def normalize_text(text_expr: str) -> str:
    # DuckDB lowercases each character without context, so substitute the Greek final sigma first.
    turkish_expr = f"replace(replace(nfc_normalize({text_expr}), 'İ', 'i'), 'I', 'ı')"
    lowercase_expr = (
        rf"lower(regexp_replace({turkish_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
    )
    return (
        rf"trim(regexp_replace({lowercase_expr}, '[\pZ\x09-\x0d\x85]+', ' ', 'g'), ' ')"
    )


_NORMALIZED_TEXTS = f"""nullif({normalize_text("instruction")}, '') AS question, {normalize_text("output")} AS answer"""

_NORMALIZED_PAIRS = f"SELECT example_id, split, {_NORMALIZED_TEXTS} FROM qa_pairs"

CROSS_SPLIT_MATCHES = f"""
WITH pairs AS ({_NORMALIZED_PAIRS})
SELECT a.example_id, a.split, count(b.example_id) AS n_same_question,
       count(*) FILTER (a.answer = b.answer) AS n_same_pair,
       min(b.example_id) AS match_id, arg_min(b.split, b.example_id) AS match_split
FROM pairs a LEFT JOIN pairs b ON a.question = b.question AND a.split <> b.split
GROUP BY a.example_id, a.split
"""

TEST_EXPOSURES = f"""
WITH pairs AS ({_NORMALIZED_PAIRS})
SELECT a.example_id,
       CASE WHEN bool_or(a.answer = b.answer) THEN 'pair' WHEN count(b.example_id) > 0 THEN 'question'
            ELSE 'none' END AS seen
FROM pairs a LEFT JOIN pairs b ON a.question = b.question AND b.split = 'train'
WHERE a.split = 'test'
GROUP BY a.example_id
"""

LEAK_FREE_IDS = f"""
WITH pairs AS (SELECT *, list_position(['test', 'validation', 'train'], split) AS place FROM ({_NORMALIZED_PAIRS}))
SELECT example_id, split
FROM pairs a
WHERE NOT EXISTS (FROM pairs b WHERE b.question = a.question AND b.place < a.place)
"""

SPLITS_BY_QUESTION = f"""
WITH drawn AS (
    SELECT example_id, split AS former_split, sha256('3407:' || coalesce(sha256(question), example_id::VARCHAR)) AS lot,
           ceil(0.075::DOUBLE * count(*) OVER ()) AS wanted
    FROM ({_NORMALIZED_PAIRS})
), rare AS (
    SELECT lot, sum(count(*)) OVER (ORDER BY lot) - count(*) AS n_before FROM drawn GROUP BY lot HAVING count(*) <= 10
)
SELECT example_id,
       CASE WHEN n_before < wanted THEN 'test' WHEN n_before < 2 * wanted THEN 'validation' ELSE 'train' END AS split,
       former_split
FROM drawn LEFT JOIN rare USING (lot)
"""

SCREENED_LINES = f"""
WITH pairs AS ({_NORMALIZED_PAIRS}), checked AS ({VALIDATED_LINES}), arrivals AS (
    SELECT line_id, split, status, list_position(['test', 'validation', 'train'], split) AS place, {_NORMALIZED_TEXTS}
    FROM checked
), compared AS (
    SELECT *, EXISTS (FROM pairs p WHERE p.question = a.question) AS is_stored,
           EXISTS (FROM pairs p WHERE p.question = a.question AND p.split <> a.split) AS stored_elsewhere,
           EXISTS (FROM arrivals b WHERE b.question = a.question AND b.place < a.place) AS outranked,
           EXISTS (FROM pairs p WHERE p.question = a.question AND p.answer = a.answer) AS pair_is_stored,
           line_id > min(line_id) OVER (PARTITION BY split, question, answer) AS came_before
    FROM arrivals a
)
SELECT line_id, split,
       CASE WHEN status <> 'ok' THEN status
            WHEN question IS NULL THEN 'no_question'
            WHEN if(is_stored, stored_elsewhere, outranked) THEN 'leak'
            WHEN pair_is_stored OR came_before THEN 'copy'
            WHEN is_stored THEN 'new_answer'
            ELSE 'new' END AS verdict
FROM compared
"""

MERGED_PAIRS = f"""
SELECT example_id, split, NULL::BIGINT AS line_id, instruction, output FROM qa_pairs
UNION ALL
SELECT (SELECT coalesce(max(example_id), -1) FROM qa_pairs) + row_number() OVER (ORDER BY line_id),
       split, line_id, instruction, output
FROM ({VALIDATED_LINES}) JOIN ({SCREENED_LINES}) USING (line_id, split)
WHERE verdict IN ('new', 'new_answer')
"""
