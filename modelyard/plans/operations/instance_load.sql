-- Each variant's hourly load and utilisation, with advice.
with samples as (
    select distinct * from instance_metrics
), hours as (
    select endpoint_name, variant_name, date_trunc('hour', ts) as hour_start, count(distinct instance_id) as instances,
           avg(invocation_count) as load_per_instance, avg(cpu_pct) as cpu_avg, avg(memory_pct) as memory_avg
    from samples
    group by all
)
select *, load_per_instance > 70 as over_target,
       case when cpu_avg > 80 or memory_avg > 80 then 'upgrade' when cpu_avg < 20 and memory_avg < 20 then 'downsize'
            else 'keep' end as sizing,
       isodow(hour_start) <= 5 and hour(hour_start) between 8 and 19 as is_peak
from hours
