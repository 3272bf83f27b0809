-- Each serverless endpoint's spells of requests without an idle gap.
with serverless as (
    select *, coalesce(ts - lag(ts) over (partition by endpoint_name order by ts, request_id) > interval 300 seconds,
                       true) as is_cold
    from (select distinct * from endpoint_requests where variant_name = 'serverless')
), numbered as (
    select *, sum(is_cold::int) over (partition by endpoint_name order by ts, request_id) as spell from serverless
)
select endpoint_name, min(ts) as first_ts, max(ts) as last_ts, count(*) as requests,
       max(latency_ms) filter (is_cold) as cold_latency_ms, avg(latency_ms) filter (not is_cold) as warm_avg_ms
from numbered
group by endpoint_name, spell
