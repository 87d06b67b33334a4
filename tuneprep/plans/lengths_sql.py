"""DuckDB SQL equivalents of the length plans."""

from tuneprep.plans.dataset_sql import COMPLETE_PAIRS
from tuneprep.plans.tokens_sql import label_pairs

_LENGTHS = f"""
SELECT example_id, split, labels, len(input_ids)::INT AS total, n_supervised AS answer, total - answer AS prompt
FROM ({label_pairs(COMPLETE_PAIRS, "example_id")})
"""

LENGTH_PROFILE = f"""
SELECT split, count(*) AS n_examples, sum(total)::BIGINT AS total_tokens, avg(total) AS mean_length,
       list(total ORDER BY total)[(count(*) * 50 + 99) // 100] AS p50,
       list(total ORDER BY total)[(count(*) * 90 + 99) // 100] AS p90,
       list(total ORDER BY total)[(count(*) * 99 + 99) // 100] AS p99,
       max(total) AS max_length, count(*) FILTER (total > 1024) AS n_truncated,
       sum(greatest(total - 1024, 0))::BIGINT AS tokens_lost
FROM ({_LENGTHS})
GROUP BY split
"""

LENGTH_QUANTILES = f"""
SELECT split, segment, percent, len(sorted) AS n_examples, sorted[(len(sorted) * percent + 99) // 100] AS n_tokens
FROM (SELECT split, segment, list(n ORDER BY n) AS sorted, unnest([50, 90, 95, 99]) AS percent
      FROM (SELECT split, unnest(['total', 'answer', 'prompt']) AS segment, unnest([total, answer, prompt]) AS n
            FROM ({_LENGTHS}))
      GROUP BY split, segment)
"""

TRUNCATION_BY_MAX_LENGTH = f"""
SELECT split, max_len, count(*) AS n_examples, count(*) FILTER (total > max_len) AS n_truncated,
       count(*) FILTER (kept = 0) AS n_unsupervised, sum(least(total, max_len))::BIGINT AS tokens_kept,
       sum(kept)::BIGINT AS supervised_kept, sum(answer - kept)::BIGINT AS supervised_lost
FROM (SELECT *, len([label FOR label IN labels[:max_len] IF label <> -100]) AS kept
      FROM (SELECT *, unnest([256, 512, 1024, 2048, 4096]) AS max_len FROM ({_LENGTHS})))
GROUP BY split, max_len
"""

PACKING_GAIN = f"""
WITH batches AS (
    SELECT split, count(*) AS members, sum(n) AS tokens, max(n) - min(n) AS padding
    FROM (SELECT split, least(total, 1024) AS n,
                 (row_number() OVER (PARTITION BY split ORDER BY example_id) - 1) // 2 AS batch_no
          FROM ({_LENGTHS}))
    GROUP BY split, batch_no
)
SELECT split, sum(members)::BIGINT AS n_examples, sum(tokens)::BIGINT AS n_tokens,
       sum(padding)::BIGINT AS padding_tokens, ceil(n_examples / 8)::BIGINT AS unpacked_steps,
       ceil(n_tokens / 1024)::BIGINT AS n_packs, ceil(n_packs / 8)::BIGINT AS packed_steps,
       unpacked_steps / packed_steps AS step_ratio
FROM batches
GROUP BY split
"""

GENERATION_BUDGET = f"""
SELECT split, count(*) AS n_examples, count(*) FILTER (answer > 256) AS n_long_answers,
       count(*) FILTER (prompt > 768) AS n_tight_prompts, sum(least(answer, 256)) / sum(answer) AS reachable_share
FROM ({_LENGTHS})
GROUP BY split
"""
