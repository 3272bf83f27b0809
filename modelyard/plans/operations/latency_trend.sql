-- Each endpoint's latency per five minutes.
with requests as (
    select distinct * from endpoint_requests
), periods as (
    select endpoint_name, time_bucket(interval 5 minutes, ts) as period_start, count(*) as requests,
           avg(latency_ms) as avg_ms, quantile_cont(latency_ms, 0.99) as p99_ms, p99_ms / 1000 as p99_seconds,
           count(*) filter (latency_ms > 100) as slow_requests
    from requests
    where latency_ms is not null
    group by 1, 2
)
select *, case when p99_ms <= 100 then 'ok' when p99_ms <= 200 then 'over_target' else 'warning' end as sla_band,
       row_number() over (partition by endpoint_name order by period_start desc) as recency
from periods
