-- Each package's lineage and reported metrics, beside the traffic that it served.
with versions as (
    select *, row_number() over (partition by model_group order by created_at, package_id) as model_version,
           try_cast(metrics_json as json) as reported
    from model_packages
), deployments as (
    from endpoint_deployments
    qualify row_number() over (partition by endpoint_name, variant_name, deployed_at order by deployment_id desc) = 1
), requests as (
    select distinct request_id, endpoint_name, variant_name, ts, latency_ms, status_code,
           try_cast(json_extract(try_cast(response_body as json), '$.churn_probability')::varchar as double) as p
    from endpoint_requests
), truths as (
    select request_id, churned
    from request_outcomes
    where churned in (0, 1)
    qualify row_number() over (partition by request_id order by reported_at desc, churned desc) = 1
), served as (
    select model_group, model_version, r.endpoint_name, latency_ms,
           if(status_code = 200 and p between 0 and 1, (p > 0.5) = (churned = 1), null)::int as is_correct
    from requests r
    asof join deployments d
        on r.endpoint_name = d.endpoint_name and r.variant_name = d.variant_name and r.ts >= d.deployed_at
    left join truths using (request_id)
)
select package_id, v.model_group, v.model_version, job_name, artifact_uri,
       try_cast(json_extract(reported, '$.metrics.validation.rmse')::varchar as double) as validation_rmse,
       try_cast(json_extract(reported, '$.dpl')::varchar as double) as dpl,
       count(endpoint_name) as requests, count(distinct endpoint_name) as endpoints,
       quantile_cont(latency_ms, 0.99) as served_p99_ms, count(is_correct) as labelled,
       avg(is_correct) as served_accuracy
from versions v
left join training_jobs j on j.job_id = v.job_id
left join served s on s.model_group = v.model_group and s.model_version = v.model_version
group by all
