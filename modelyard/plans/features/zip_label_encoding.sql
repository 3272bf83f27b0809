-- Each sale with the place of its zip code in sorted order.
select row_id, zipcode, if(zipcode is null, null, dense_rank() over (order by zipcode nulls last) - 1) as zip_index,
       (select count(distinct zipcode) from home_sales) as class_count
from home_sales
