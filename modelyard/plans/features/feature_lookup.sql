-- The newest record of every block that has a sale.
with records as (
    select distinct * from housing_blocks where block_id is not null and event_time is not null
), newest as (
    select * from records qualify row_number() over (partition by block_id order by event_time desc, write_id desc) = 1
)
select block_id, write_id is not null as found, write_id, event_time, median_income, households, ocean_proximity
from (select distinct block_id from home_sales where block_id is not null) left join newest using (block_id)
