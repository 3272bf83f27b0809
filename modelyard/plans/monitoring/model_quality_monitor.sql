-- Each variant's daily confusion matrix, rates, log loss and tier, with the AUC from mid-ranks.
with answers as (
    select distinct request_id, endpoint_name, variant_name, ts,
           try_cast(json_extract(try_cast(response_body as json), '$.churn_probability')::varchar as double) as p
    from endpoint_requests
    where status_code = 200
), predictions as (
    select * from answers where p between 0 and 1
), truths as (
    select request_id, churned
    from request_outcomes
    where churned in (0, 1)
    qualify row_number() over (partition by request_id order by reported_at desc, churned desc) = 1
), ranked as (
    select endpoint_name, variant_name, ts::date as request_date, churned = 1 as actual, p > 0.5 as predicted,
           if(actual, p, 1 - p) as given, (rank() over peers + count(*) over peers) / 2 as mid_rank
    from predictions join truths using (request_id)
    window peers as (partition by endpoint_name, variant_name, ts::date order by p)
), counts as (
    select endpoint_name, variant_name, request_date, count(*) as n,
           count(*) filter (actual and predicted) as tp, count(*) filter (not actual and predicted) as fp,
           count(*) filter (actual and not predicted) as fn, count(*) filter (not actual and not predicted) as tn,
           sum(mid_rank) filter (actual) as rank_sum, avg(least(-ln(greatest(given, 1e-300)), 100)) as loss
    from ranked
    group by all
)
select * exclude (rank_sum, loss), (tp + fn) / n as actual_rate, (tp + fp) / n as predicted_rate,
       (tp + tn) / n as accuracy, tp / greatest(tp + fp, 1) as precision_rate, tp / greatest(tp + fn, 1) as recall_rate,
       tn / greatest(tn + fp, 1) as specificity, 2 * tp / greatest(2 * tp + fp + fn, 1) as f1,
       (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) as auc, loss as log_loss,
       case when accuracy > 0.85 and recall_rate > 0.8 then 'strong' when accuracy > 0.75 then 'acceptable'
            else 'weak' end as fit_tier
from counts
