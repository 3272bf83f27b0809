-- The rows read, kept and dropped from each delivered file.
with sales as (
    select src_file, try_cast(regexp_extract(price, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) as double) as amount,
           try_cast(regexp_extract(bedrooms, '^ *(-?[0-9]+)(\.[0-9]+)? *$', 1) as int) as rooms,
           try_cast(regexp_extract(sqft_living, '^ *(-?[0-9]+)(\.[0-9]+)? *$', 1) as int) as area,
           amount > 0 and rooms between 1 and 10 and area > 0 as is_kept
    from home_sales
)
select src_file, count(*) as rows_read, count(*) filter (is_kept) as rows_kept, rows_read - rows_kept as rows_dropped,
       100 * rows_kept / rows_read as kept_pct, coalesce(sum(amount) filter (is_kept), 0) as price_total
from sales
group by src_file
