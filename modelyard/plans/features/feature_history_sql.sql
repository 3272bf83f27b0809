-- The housing stock at the end of each month, by location.
with records as (
    select distinct * from housing_blocks where block_id is not null and event_time is not null
), snapshots as (
    select month_start, r.*
    from (select distinct date_trunc('month', event_time)::date as month_start from records)
    join records r on event_time < month_start + interval 1 month
    qualify row_number() over (partition by month_start, block_id order by event_time desc, write_id desc) = 1
)
select month_start, coalesce(ocean_proximity, '(none)') as ocean_proximity, count(*) as blocks,
       count(*) filter (event_time >= month_start) as updated_blocks, avg(median_income) as avg_income,
       avg(median_house_value) as avg_house_value
from snapshots
group by 1, 2
