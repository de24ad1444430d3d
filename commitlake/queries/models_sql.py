"""DuckDB reference SQL for the keyword rule evaluation in ``models``, which needs no trained model."""

from commitlake.queries.shared_sql import HAS_MERGE_KEYWORD

KEYWORD_RULE_METRICS = f"""
WITH guesses AS (SELECT ifnull(num_parents > 1, false) AS truth, {HAS_MERGE_KEYWORD} AS guess FROM commit_rows),
scored AS (
    SELECT *, count_if(truth = guess) OVER class AS hits, count(*) OVER class AS support,
        if(truth, count_if(guess) OVER (), count_if(NOT guess) OVER ()) AS guessed
    FROM guesses WINDOW class AS (PARTITION BY truth))
SELECT count(*) FILTER (NOT truth AND NOT guess) AS tn, count(*) FILTER (NOT truth AND guess) AS fp,
    count(*) FILTER (truth AND NOT guess) AS fn, count(*) FILTER (truth AND guess) AS tp,
    avg((truth = guess)::INT) AS accuracy, avg(if(guessed = 0, 0, hits / guessed)) AS weighted_precision,
    avg(hits / support) AS weighted_recall, avg(2 * hits / (support + guessed)) AS weighted_f1
FROM scored"""
