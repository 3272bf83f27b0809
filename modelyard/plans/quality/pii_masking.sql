-- Four replacements, each applied to the result of the one before.
with without_emails as (
    select doc_id, regexp_replace(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+', '[EMAIL]', 'g') as step1,
           len(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')) as emails
    from documents
), without_keys as (
    select *, len(regexp_extract_all(step1, '[0-9a-f]{32,}')) as secrets,
           regexp_extract_all(regexp_replace(step1, '[0-9a-f]{32,}', '[KEY]', 'g'), '[0-9]+|[^0-9]+') as runs
    from without_emails
), without_cards as (
    select *, len([run for run in runs if regexp_full_match(run, '[0-9]{13,19}')]) as cards,
           if(step1 = '', '',
              array_to_string([if(regexp_full_match(run, '[0-9]{13,19}'), '[CARD]', run) for run in runs], '')) as step3
    from without_keys
)
select doc_id, regexp_replace(step3, '(\+[0-9]{1,3} )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}', '[PHONE]', 'g') as masked_text,
       coalesce(emails, 0)::int as emails, coalesce(secrets, 0)::int as secrets, coalesce(cards, 0)::int as cards,
       coalesce(len(regexp_extract_all(step3, '\([0-9]{3}\) [0-9]{3}-[0-9]{4}')), 0)::int as phones
from without_cards
