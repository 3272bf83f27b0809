-- Each block's newest record and the number of its versions.
with records as (
    select distinct * from housing_blocks where block_id is not null and event_time is not null
)
select block_id::varchar as record_id, strftime(r.event_time, '%Y-%m-%dT%H:%M:%SZ') as event_time, write_id,
       count(*) over (partition by block_id) as versions, * exclude (block_id, event_time, write_id)
from records r
qualify row_number() over (partition by block_id order by r.event_time desc, write_id desc) = 1
