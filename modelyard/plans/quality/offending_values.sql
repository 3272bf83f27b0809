-- Every value outside its range or its allowed categories.
with numbers as (
    select row_id, customer_id, unnest(['age', 'tenure', 'monthly_charges', 'total_charges']) as column_name,
           unnest([age, tenure, monthly_charges,
                   try_cast(regexp_extract(total_charges, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) as double)]) as value,
           unnest([18, 0, 0, 0]) as lowest, unnest([100, 120, 1000, 100000]) as highest
    from subscribers
), offences as (
    select row_id, column_name, customer_id, 'range' as rule, value as number_value, null as text_value
    from numbers where value not between lowest and highest
    union all
    select row_id, 'gender', customer_id, 'category', null, gender
    from subscribers where gender not in ('Male', 'Female', 'Other')
    union all
    select row_id, 'churn', customer_id, 'category', null, churn from subscribers where churn not in ('Yes', 'No')
)
select *, count(*) over (partition by column_name, number_value, text_value) as occurrences from offences
