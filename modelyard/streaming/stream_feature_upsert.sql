-- Each block's newest record.
with records as (
    select distinct * from housing_blocks where block_id is not null and event_time is not null
)
select block_id, * exclude (block_id)
from records
qualify row_number() over (partition by block_id order by event_time desc, write_id desc) = 1
