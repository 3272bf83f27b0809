-- Values clipped to their ranges, with the names of the clipped columns.
with typed as (
    select *, try_cast(regexp_extract(total_charges, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) as double) as total
    from subscribers
)
select row_id,
       case when s.age < 18 then 18 when s.age > 100 then 100 else s.age end as age,
       case when s.tenure < 0 then 0 when s.tenure > 120 then 120 else s.tenure end as tenure,
       case when s.monthly_charges < 0 then 0 when s.monthly_charges > 1000 then 1000 else s.monthly_charges end
           as monthly_charges,
       case when total < 0 then 0 when total > 100000 then 100000 else total end as total_charges,
       concat_ws(',', if(s.age not between 18 and 100, 'age', null),
                      if(s.tenure not between 0 and 120, 'tenure', null),
                      if(s.monthly_charges not between 0 and 1000, 'monthly_charges', null),
                      if(total not between 0 and 100000, 'total_charges', null)) as flagged_columns,
       flagged_columns != '' as removed
from typed s
