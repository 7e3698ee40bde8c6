-- Application id and key from each logged authorization header: 'Bearer ' and standard
-- base64 of 'id:key', padded or not, line breaks ignored; anything else is invalid.
with r as (
    select request_id, "authorization" as h, strpos("authorization", ' ') as sp
    from api_requests where "authorization" is not null
), q as (
    select request_id,
           case when sp > 0 and substr(h, 1, sp - 1) = 'Bearer'
                then replace(replace(substr(h, sp + 1), chr(13), ''), chr(10), '') end as rest
    from r
), d as (
    select request_id, case
        when rest is null then null
        when regexp_full_match(rest, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            then try(decode(from_base64(rest)))
        when regexp_full_match(rest, '[A-Za-z0-9+/]*') and length(rest) % 4 <> 1
            then try(decode(from_base64(rest || repeat('=', (4 - length(rest) % 4) % 4))))
        end as text
    from q
), v as (
    select request_id, text,
           coalesce(text is not null and strpos(text, ':') > 1 and length(text) > strpos(text, ':'), false) as valid
    from d
)
select request_id, valid,
       case when valid then substr(text, 1, strpos(text, ':') - 1) end as application_id,
       case when valid then substr(text, strpos(text, ':') + 1) end as application_key
from v
