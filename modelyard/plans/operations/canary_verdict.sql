-- Each green canary's measures against its blue variant, and the verdict.
with requests as (
    select distinct * from endpoint_requests
), samples as (
    select distinct * from instance_metrics
), variants as (
    select endpoint_name, variant_name, count(request_id) as n, quantile_cont(latency_ms, 0.99) as p99,
           avg((status_code between 500 and 599)::int) as error_rate,
           count(*) filter (status_code between 200 and 299) as successes,
           avg(cpu_pct) as cpu, avg(memory_pct) as memory
    from (from requests union all by name from samples)
    group by all
    having n > 0
), measures as (
    select endpoint_name, b.n as blue_requests, g.n as green_requests, b.p99 as blue_p99, g.p99 as green_p99,
           g.error_rate as green_error_rate, g.cpu as green_cpu, g.memory as green_memory,
           9 * g.successes / nullif(b.successes, 0) as throughput_ratio,
           [green_p99 < 150, green_p99 < 1.5 * blue_p99, green_error_rate < 0.01, green_cpu < 80, green_memory < 85,
            throughput_ratio > 0.9] as checks
    from variants b join variants g using (endpoint_name)
    where b.variant_name = 'blue' and g.variant_name = 'green'
)
select * exclude (checks),
       case when list_contains(checks, false) then 'rollback' when list_count(checks) < 6 then 'hold' else 'promote' end
           as verdict
from measures
