-- For each arrival, the requests that had arrived by then and not yet ended, itself included.
with calls as (
    select distinct request_id, endpoint_name, ts, epoch_us(ts) as opens,
           opens + greatest(floor(1000 * (coalesce(latency_ms, 0) + coalesce(overhead_ms, 0)) + 0.5), 1) as closes
    from endpoint_requests
    where variant_name = 'serverless'
), arrivals as (
    select endpoint_name, a.request_id, a.ts, count(*) as in_flight
    from calls a join calls b using (endpoint_name)
    where (b.opens, b.request_id) <= (a.opens, a.request_id) and b.closes > a.opens
    group by all
)
select endpoint_name, date_trunc('hour', ts) as hour_start, count(*) as requests, max(in_flight) as peak_concurrency,
       count(*) filter (in_flight > 5) as over_limit
from arrivals
group by all
