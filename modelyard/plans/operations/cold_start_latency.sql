-- The latency of requests after an idle spell against that of the others.
with serverless as (
    select *, coalesce(ts - lag(ts) over (partition by endpoint_name order by ts, request_id) > interval 300 seconds,
                       true) as is_cold
    from (select distinct * from endpoint_requests where variant_name = 'serverless')
)
select endpoint_name, count(*) filter (is_cold) as cold_requests, count(*) filter (not is_cold) as warm_requests,
       avg(latency_ms) filter (is_cold) as cold_avg_ms, avg(latency_ms) filter (not is_cold) as warm_avg_ms,
       if(warm_avg_ms <= 0, 0 * cold_avg_ms, cold_avg_ms / warm_avg_ms) as slowdown
from serverless
group by endpoint_name
