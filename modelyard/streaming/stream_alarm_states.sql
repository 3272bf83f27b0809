-- The changes of each variant's latency alarm. A period after each one with data is added, for silence to clear it.
with requests as (
    select distinct * from endpoint_requests
), measured as (
    select endpoint_name, variant_name, time_bucket(interval 5 minutes, ts) + interval 5 minutes as changed_at,
           quantile_cont(latency_ms, 0.99) as p99_ms
    from requests
    where variant_name in ('blue', 'green')
    group by all
), periods as (
    select endpoint_name, variant_name, changed_at, max(p99_ms) as p99_ms
    from (from measured
          union all
          select endpoint_name, variant_name, changed_at + interval 5 minutes, null from measured)
    group by all
), states as (
    select *, if(p99_ms > 500 and lag(p99_ms) over (partition by endpoint_name, variant_name order by changed_at) > 500,
                 'ALARM', 'OK') as new_state
    from periods
)
select endpoint_name, variant_name, changed_at, new_state, p99_ms
from states
qualify new_state != lag(new_state, 1, 'OK') over (partition by endpoint_name, variant_name order by changed_at)
