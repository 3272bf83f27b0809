-- The instances that each hour's busiest minute called for, within the limits of the schedule.
with samples as (
    select distinct * from instance_metrics
), minutes as (
    select endpoint_name, variant_name, date_trunc('minute', ts) as minute_start,
           isodow(ts) <= 5 and hour(ts) between 8 and 19 as is_peak, sum(invocation_count)::bigint as calls
    from samples
    where invocation_count is not null
    group by all
)
select endpoint_name, variant_name, date_trunc('hour', minute_start) as hour_start,
       if(is_peak, 3, 1) as min_instances, if(is_peak, 4, 2) as max_instances, max(calls) as peak_calls,
       ceil(peak_calls / 70)::bigint as needed_instances,
       least(greatest(needed_instances, min_instances), max_instances) as planned_instances,
       count(*) filter (calls > 70 * if(is_peak, 4, 2)) as short_minutes
from minutes
group by endpoint_name, variant_name, hour_start, is_peak
