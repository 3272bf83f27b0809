-- Tidy white space, with ids in upper case and categories in lower case.
with tidy as (
    select *,
           upper(nullif(trim(regexp_replace(customer_id, '[ \t\r\n]+', ' ', 'g'), ' '), '')) as new_id,
           lower(nullif(trim(regexp_replace(gender, '[ \t\r\n]+', ' ', 'g'), ' '), '')) as new_gender,
           lower(nullif(trim(regexp_replace(payment_method, '[ \t\r\n]+', ' ', 'g'), ' '), '')) as new_method,
           lower(nullif(trim(regexp_replace(churn, '[ \t\r\n]+', ' ', 'g'), ' '), '')) as new_churn,
           (new_id is distinct from customer_id)::int + (new_gender is distinct from gender)::int
               + (new_method is distinct from payment_method)::int + (new_churn is distinct from churn)::int as changed
    from subscribers
)
select row_id, new_id as customer_id, new_gender as gender, new_method as payment_method, new_churn as churn, changed
from tidy
