-- Each package's five checks for production.
with measures as (
    select *, try_cast(metrics_json as json) as document,
           try_cast(json_extract(document, '$.metrics.validation.rmse')::varchar as double) as rmse,
           try_cast(json_extract(document, '$.metrics.validation.f1')::varchar as double) as f1,
           try_cast(json_extract(document, '$.dpl')::varchar as double) as dpl,
           try_cast(json_extract(document, '$.top5_share')::varchar as double) as top5_share,
           try_cast(json_extract(document, '$.p99_ms')::varchar as double) as p99_ms
    from model_packages
)
select package_id, model_group, rmse, lag(rmse) over history as previous_rmse,
       coalesce(if(row_number() over history = 1, rmse is not null, rmse < previous_rmse), false) as rmse_ok,
       coalesce(f1 > 0.85, false) as f1_ok, coalesce(abs(dpl) < 0.1, false) as fairness_ok,
       coalesce(top5_share >= 0.7, false) as explain_ok, coalesce(p99_ms < 100, false) as latency_ok,
       if(rmse_ok and f1_ok and fairness_ok and explain_ok and latency_ok, 'Approved', 'Rejected') as decision
from measures
window history as (partition by model_group order by created_at, package_id)
