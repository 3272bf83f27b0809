-- The rows without a gap in any column that is at most 20% null.
with cells as (
    from (select row_id as id, columns(*)::varchar from subscribers)
    unpivot include nulls (value for name in (columns(* exclude (id))))
), verdicts as (
    select name, 5 * (count(*) - count(value)) > count(*) as is_dropped from cells group by name
)
select row_id, extract_date,
       (select coalesce(string_agg(name, ',' order by name), '') from verdicts where is_dropped) as dropped_columns,
       (select count(*)::int from verdicts where not is_dropped) as kept_columns
from subscribers
where row_id not in (select id from cells join verdicts using (name) where value is null and not is_dropped)
