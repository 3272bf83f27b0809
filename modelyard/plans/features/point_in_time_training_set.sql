-- Each sale with its block's last record at or before the sale.
select row_id, s.block_id, sold_at,
       try_cast(regexp_extract(price, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) as double) as sale_price,
       write_id, event_time, median_income, households, ocean_proximity
from home_sales s left join housing_blocks b on s.block_id = b.block_id and event_time <= sold_at
qualify row_number() over (partition by row_id order by event_time desc, write_id desc) = 1
