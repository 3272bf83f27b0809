-- Runs of five-minute periods above each alarm's threshold.
with requests as (
    select distinct * from endpoint_requests
), samples as (
    select distinct * from instance_metrics
), periods as (
    select endpoint_name, time_bucket(interval 5 minutes, ts) as period,
           [quantile_cont(latency_ms, 0.99), count(*) filter (status_code between 500 and 599), avg(cpu_pct),
            avg(memory_pct)] as measured
    from (from requests union all by name from samples)
    group by 1, 2
), checks as (
    select endpoint_name, period, unnest(['high_latency', 'high_errors', 'high_cpu', 'high_memory']) as alarm,
           unnest(measured) as value, unnest([1000, 50, 80, 85]) as threshold, unnest([2, 1, 2, 2]) as needed
    from periods
), breaches as (
    select *, epoch(period) / 300 - row_number() over (partition by endpoint_name, alarm order by period) as run
    from checks
    where value > threshold
)
select endpoint_name, alarm, min(period) as run_start, min(period) + needed * interval 5 minutes as fired_at,
       count(*) as periods, max(value) as peak
from breaches
group by endpoint_name, alarm, needed, run
having count(*) >= needed
