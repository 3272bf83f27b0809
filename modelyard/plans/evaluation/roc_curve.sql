-- Each classifier's ROC curve, from the origin down through its distinct scores.
with scores as (
    select * from holdout_scores where task = 'classification' and y_true in (0, 1) and y_pred between 0 and 1
), steps as (
    select model_name, y_pred as threshold, count(*) filter (y_true = 1) as positives,
           count(*) filter (y_true = 0) as negatives
    from scores
    group by all
    union all
    select distinct model_name, null, 0, 0 from scores
), points as (
    select model_name, row_number() over downwards - 1 as point_no, threshold,
           (sum(positives) over downwards)::bigint as tp, (sum(negatives) over downwards)::bigint as fp,
           sum(positives) over model as p, sum(negatives) over model as n
    from steps
    window model as (partition by model_name),
           downwards as (partition by model_name order by threshold desc nulls first)
)
select * exclude (p, n), tp / nullif(p, 0) as tpr, fp / nullif(n, 0) as fpr,
       p * n > 0 and row_number() over (partition by model_name order by tp * n - fp * p desc, point_no) = 1 as is_best
from points
