with payloads as (
    select page_id, coalesce(html, '') as payload, unhex(sha1(coalesce(html, '')))::bit::varchar as bits from pages
), originals as (
    select *, max(page_id) over (partition by payload) as original from payloads
)
select page_id, strlen(payload) as payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * place + 1:5 * place + 5])::int + 1] for place in range(32)
    ], '') as payload_digest,
    if(page_id = original, 'response', 'revisit') as record_type, nullif(original, page_id) as refers_to
from originals
