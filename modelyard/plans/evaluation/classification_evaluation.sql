-- Each classifier's confusion matrix, rates, log loss and tier, with the AUC from mid-ranks.
with scores as (
    select * from holdout_scores where task = 'classification' and y_true in (0, 1) and y_pred between 0 and 1
), ranked as (
    select *, y_true = 1 as actual, y_pred >= 0.5 as predicted, if(actual, y_pred, 1 - y_pred) as given,
           rank() over (partition by model_name order by y_pred)
               + (count(*) over (partition by model_name, y_pred) - 1) / 2 as mid_rank
    from scores
), counts as (
    select model_name, count(*) as n,
           count(*) filter (actual and predicted) as tp, count(*) filter (not actual and predicted) as fp,
           count(*) filter (actual and not predicted) as fn, count(*) filter (not actual and not predicted) as tn,
           sum(mid_rank) filter (actual) as rank_sum, avg(least(-ln(greatest(given, 1e-300)), 100)) as loss
    from ranked
    group by model_name
)
select model_name, n, tp, fp, fn, tn, (tp + fn) / n as actual_rate, (tp + fp) / n as predicted_rate,
       (tp + tn) / n as accuracy, tp / greatest(tp + fp, 1) as precision_rate, tp / greatest(tp + fn, 1) as recall_rate,
       tn / greatest(tn + fp, 1) as specificity, 2 * tp / greatest(2 * tp + fp + fn, 1) as f1,
       (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) as auc, loss as log_loss,
       case when accuracy > 0.85 and recall_rate > 0.8 then 'strong' when accuracy > 0.75 then 'acceptable'
            else 'weak' end as fit_tier
from counts
