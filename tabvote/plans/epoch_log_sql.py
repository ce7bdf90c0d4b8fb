"""DuckDB reference queries for ``epoch_log``."""

from tabvote.plans.passengers_sql import log_loss

EPOCH_METRICS = f"""
SELECT fit_id, epoch_no, phase, count(*) AS examples, favg({log_loss("y", "z")}) AS log_loss,
       avg(((z > 0)::INTEGER = y)::INTEGER) AS accuracy
FROM (SELECT *, unnest(targets) AS y, unnest(logits) AS z FROM (SELECT DISTINCT * FROM epoch_batches))
WHERE y IS NOT NULL AND NOT isnan(z) GROUP BY ALL
"""

EARLY_STOPS = f"""
WITH curves AS (
    SELECT *, row_number() OVER (PARTITION BY fit_id ORDER BY epoch_no) AS step
    FROM ({EPOCH_METRICS}) WHERE phase = 'val'
), tracked AS (
    SELECT *,
           min({{'loss': log_loss, 'step': step, 'epoch': epoch_no}})
               OVER (PARTITION BY fit_id ORDER BY step) AS best
    FROM curves
)
SELECT fit_id, epoch_no AS stop_epoch, step - best.step >= 5 AS stopped, best.epoch AS best_epoch,
       best.loss AS best_loss, accuracy AS reported_accuracy
FROM tracked
QUALIFY row_number() OVER (PARTITION BY fit_id ORDER BY stopped DESC, if(stopped, step, -step)) = 1
"""

PRUNED_FITS = f"""
WITH curves AS (
    SELECT fit_id, epoch_no, max(accuracy) OVER (PARTITION BY fit_id ORDER BY epoch_no) AS best,
           if(count(*) OVER epoch >= 5, median(accuracy) OVER epoch, NULL) AS bar,
           max(accuracy) OVER (PARTITION BY fit_id) AS best_overall,
           row_number() OVER (PARTITION BY fit_id ORDER BY epoch_no DESC) - 1 AS later
    FROM ({EPOCH_METRICS}) WHERE phase = 'val' WINDOW epoch AS (PARTITION BY epoch_no)
)
SELECT fit_id, coalesce(bar - best > 1e-9, false) AS pruned, epoch_no AS stop_epoch, later::INTEGER AS epochs_saved,
       best AS best_at_stop, best_overall
FROM curves
QUALIFY row_number() OVER (PARTITION BY fit_id ORDER BY pruned DESC, if(pruned, epoch_no, -epoch_no)) = 1
"""
