-- Every request once, with the hour of its call.
select distinct request_id, date_trunc('hour', ts) as capture_hour, ts, endpoint_name, variant_name, content_type,
       request_body, response_body
from endpoint_requests
