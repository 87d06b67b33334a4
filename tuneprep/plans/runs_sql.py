"""DuckDB SQL equivalents of the training run reports."""

_LATEST_RECORDS = """
SELECT DISTINCT ON (split, run_id, step, example_id) *, coalesce(isfinite(loss_sum) AND n_tokens > 0, false) AS usable
FROM loss_records
ORDER BY logged_at DESC, record_id DESC
"""

LOSS_CURVES = f"""
SELECT run_id, ceil(step / 10)::BIGINT * 10 AS end_step, count(*) FILTER (usable) AS n_records,
       count(*) FILTER (NOT usable) AS n_unusable, sum(if(usable, n_tokens, 0))::BIGINT AS n_tokens,
       sum(loss_sum) FILTER (usable) / sum(n_tokens) FILTER (usable) AS mean_loss
FROM ({_LATEST_RECORDS})
WHERE split = 'train'
GROUP BY run_id, end_step
"""

CHECKPOINT_LOSSES = f"""
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_loss, step) = 1 AS is_best
FROM (SELECT run_id, step, count(*) AS n_examples, sum(n_tokens)::BIGINT AS n_tokens,
             sum(loss_sum) / sum(n_tokens) AS mean_loss
      FROM ({_LATEST_RECORDS})
      WHERE split = 'validation' AND usable
      GROUP BY run_id, step)
"""

RUN_METRICS = f"""
SELECT run_id, base_model, lora_rank, learning_rate, first_loss, last_loss,
       100 * (first_loss - last_loss) / nullif(first_loss, 0) AS drop_percent, last_step, hours
FROM training_runs
LEFT JOIN (SELECT run_id, arg_min(mean_loss, end_step) AS first_loss, arg_max(mean_loss, end_step) AS last_loss
           FROM ({LOSS_CURVES})
           GROUP BY run_id) USING (run_id)
LEFT JOIN (SELECT run_id, max(step) AS last_step,
                  date_diff('microsecond', min(logged_at), max(logged_at)) / 3600e6 AS hours
           FROM loss_records
           GROUP BY run_id) USING (run_id)
"""

RESTART_POINTS = """
WITH logged AS (
    SELECT run_id, step, count(DISTINCT record_id) AS versions
    FROM loss_records
    WHERE split = 'train'
    GROUP BY run_id, step, example_id
)
SELECT run_id, coalesce(max(step), 0) AS last_step, last_step >= planned_steps AS finished,
       if(finished, NULL, floor(last_step / 1000) * 1000)::INT AS resume_step,
       planned_steps - resume_step AS steps_left, count(DISTINCT step) FILTER (versions > 1) AS steps_redone
FROM training_runs LEFT JOIN logged USING (run_id)
GROUP BY run_id, planned_steps
"""

LOSS_SPIKES = f"""
WITH records AS (FROM ({_LATEST_RECORDS}) WHERE split = 'train' AND usable), steps AS (
    SELECT run_id, step, sum(loss_sum) / sum(n_tokens) AS step_loss FROM records GROUP BY run_id, step
), histories AS (
    SELECT *, list(step_loss) OVER (
        PARTITION BY run_id ORDER BY step RANGE BETWEEN 500 PRECEDING AND 1 PRECEDING) AS history
    FROM steps
), levels AS (
    SELECT *, list_median([abs(loss - median_loss) FOR loss IN history]) AS mad
    FROM (SELECT *, list_median(history) AS median_loss FROM histories WHERE len(history) >= 5)
)
SELECT run_id, step, example_id, loss_sum / n_tokens AS example_loss, step_loss, median_loss, mad
FROM levels JOIN records USING (run_id, step)
WHERE least(step_loss, example_loss) > median_loss + 6 * mad + 0.000001
"""

AS_OF_CHECKPOINTS = f"""
WITH checkpoints AS (
    SELECT run_id, step, saved_at, mean_loss
    FROM (SELECT run_id, step, max(logged_at) AS saved_at FROM loss_records WHERE split = 'validation' GROUP BY ALL)
    LEFT JOIN ({CHECKPOINT_LOSSES}) USING (run_id, step)
)
SELECT DISTINCT ON (prediction_id)
       prediction_id, p.run_id, example_id, step AS checkpoint_step, saved_at, mean_loss AS validation_loss
FROM run_predictions p LEFT JOIN checkpoints c ON c.run_id = p.run_id AND saved_at <= generated_at
ORDER BY saved_at DESC, step DESC
"""

SESSIONS = """
WITH pauses AS (
    SELECT *, date_diff('microsecond', lag(logged_at) OVER (PARTITION BY run_id ORDER BY logged_at), logged_at) AS pause
    FROM (SELECT DISTINCT record_id, run_id, step, logged_at FROM loss_records)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY run_id ORDER BY logged_at) AS session_no FROM pauses
)
SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_records, min(step) AS min_step,
       max(step) AS max_step, max(pause) FILTER (pause > 600e6) / 1e6 AS stall_seconds
FROM numbered
GROUP BY run_id, session_no
"""

SESSION_THROUGHPUT = f"""
SELECT *, n_tokens / nullif(date_diff('microsecond', started_at, ended_at) / 1e6, 0) AS tokens_per_second
FROM (SELECT s.*, coalesce(sum(r.n_tokens), 0)::BIGINT AS n_tokens, sum(loss_sum) / sum(r.n_tokens) AS mean_loss
      FROM ({SESSIONS}) s
      LEFT JOIN (SELECT DISTINCT * FROM loss_records WHERE split = 'train' AND isfinite(loss_sum) AND n_tokens > 0) r
             ON r.run_id = s.run_id AND logged_at BETWEEN started_at AND ended_at
      GROUP BY ALL)
"""

STALLS = f"""
WITH pauses AS (
    SELECT run_id, ended_at AS stalled_at, lead(started_at) OVER run AS resumed_at, max_step AS last_step,
           lead(min_step) OVER run AS resumed_step,
           (epoch_us(coalesce(resumed_at, max(ended_at) OVER ())) - epoch_us(ended_at)) / 1e6 AS stall_seconds
    FROM ({SESSIONS})
    WINDOW run AS (PARTITION BY run_id ORDER BY started_at)
)
SELECT pauses.*, if(resumed_at IS NULL, NULL, greatest(last_step::BIGINT + 1 - resumed_step, 0)) AS steps_redone
FROM pauses LEFT JOIN training_runs USING (run_id)
WHERE resumed_at IS NOT NULL OR last_step < planned_steps AND stall_seconds > 600
"""

STALL_OVERLAPS = f"""
WITH sessions AS ({SESSIONS}), pauses AS (
    SELECT *, coalesce(resumed_at, (SELECT max(ended_at) FROM sessions)) AS until FROM ({STALLS})
), states AS (
    SELECT run_id, started_at, ended_at, true AS working FROM sessions
    UNION ALL SELECT run_id, stalled_at, until, false FROM pauses
), met AS (
    SELECT p.*, working, epoch_us(least(until, ended_at)) - epoch_us(greatest(stalled_at, started_at)) AS micros
    FROM pauses p LEFT JOIN states s ON s.run_id <> p.run_id AND started_at < until AND ended_at > stalled_at
)
SELECT run_id, stalled_at, resumed_at, stall_seconds, count(*) FILTER (working) AS other_sessions,
       count(*) FILTER (NOT working) AS other_stalls,
       sum(if(working, micros, 0)) / 1e6 / stall_seconds AS runs_working,
       sum(if(NOT working, micros, 0)) / 1e6 / stall_seconds AS runs_stalled,
       runs_stalled >= 1 AND sum(if(working, -micros, micros)) > 0 AS outage
FROM met
GROUP BY run_id, stalled_at, resumed_at, stall_seconds
"""

SPIKE_EXAMPLES = f"""
SELECT example_id, count(*) AS n_spikes, count(DISTINCT run_id) AS n_runs,
       max(example_loss - median_loss) AS worst_excess, instruction, output
FROM ({LOSS_SPIKES}) LEFT JOIN qa_pairs USING (example_id)
GROUP BY ALL
"""
