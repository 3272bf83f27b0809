-- Nulls and distinct values of every column, and a summary of those stored as numbers.
with texts as (
    from (select columns(* exclude (row_id))::varchar
          from (select * replace (monthly_charges + 0.0 as monthly_charges) from subscribers))
    unpivot include nulls (value for column_name in (columns(*)))
), counts as (
    select column_name, count(*) as row_count, count(*) - count(value) as null_count, count(value) as valid_count,
           100 * null_count / row_count as null_pct, count(distinct value) as distinct_count
    from texts
    group by column_name
), numbers as (
    select unnest(['senior_citizen', 'age', 'tenure', 'num_services', 'monthly_charges']) as column_name,
           unnest([senior_citizen, age, tenure, num_services, monthly_charges]) as value
    from subscribers
), summaries as (
    select column_name, avg(value) as mean, stddev_samp(value) as std_dev, min(value) as min_value,
           quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.5) as q2, quantile_cont(value, 0.75) as q3,
           max(value) as max_value
    from numbers
    group by column_name
)
select * from counts left join summaries using (column_name)
