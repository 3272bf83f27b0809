-- Each classifier's confusion matrix and rates at three thresholds.
with scores as (
    select * from holdout_scores where task = 'classification' and y_true in (0, 1) and y_pred between 0 and 1
), decisions as (
    select model_name, y_true = 1 as actual, unnest([30, 50, 70]) as threshold_pct,
           unnest([y_pred >= 0.3, y_pred >= 0.5, y_pred >= 0.7]) as predicted
    from scores
)
select model_name, threshold_pct,
       count(*) filter (actual and predicted) as tp, count(*) filter (not actual and predicted) as fp,
       count(*) filter (actual and not predicted) as fn, count(*) filter (not actual and not predicted) as tn,
       tp / greatest(tp + fp, 1) as precision_rate, tp / greatest(tp + fn, 1) as recall_rate,
       2 * tp / greatest(2 * tp + fp + fn, 1) as f1
from decisions
group by model_name, threshold_pct
