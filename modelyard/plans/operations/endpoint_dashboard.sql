-- Each endpoint's traffic and utilisation per minute.
with requests as (
    select distinct * from endpoint_requests
), samples as (
    select distinct * from instance_metrics
)
select endpoint_name, date_trunc('minute', ts) as minute_start, count(request_id) as invocations,
       count(request_id) / 60 as requests_per_second,
       count(*) filter (status_code between 400 and 499) as errors_4xx,
       count(*) filter (status_code between 500 and 599) as errors_5xx,
       quantile_cont(latency_ms, 0.5) as latency_p50, avg(latency_ms) as latency_avg,
       quantile_cont(latency_ms, 0.99) as latency_p99, max(latency_ms) as latency_max,
       avg(overhead_ms) as overhead_avg, quantile_cont(overhead_ms, 0.99) as overhead_p99,
       max(overhead_ms) as overhead_max, avg(cpu_pct) as cpu_avg, avg(memory_pct) as memory_avg
from (from requests union all by name from samples)
group by all
