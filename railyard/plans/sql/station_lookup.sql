-- Stations named by '/station/{id}' requests; unknown ids give no row.
with recs as (
    select distinct name, crs_code, national_location_code, location from station_list
), codes as (
    select three_alpha, arg_min(tiploc, position) as tiploc
    from location_codes where three_alpha is not null group by three_alpha
), matched as (
    select r.*, c.tiploc from recs r left join codes c on r.crs_code = c.three_alpha
), early as (
    select *, case
        when tiploc is null then 'unmatched'
        when name is null or crs_code is null or national_location_code is null or location is null
             or location.latitude is null or location.longitude is null then 'missing_value'
        when length(tiploc) > 7 or length(crs_code) > 3 then 'too_long' end as early_reason
    from matched
), judged as (
    select *, case
        when early_reason is not null then early_reason
        when sum(case when early_reason is null then 1 else 0 end) over (partition by tiploc) > 1
          or sum(case when early_reason is null then 1 else 0 end) over (partition by crs_code) > 1
          or sum(case when early_reason is null then 1 else 0 end) over (partition by national_location_code) > 1
        then 'duplicate_key' end as reason
    from early
),
stations as (
    select tiploc, national_location_code as nlc, name, crs_code as crs,
           cast(location.latitude as float) as latitude, cast(location.longitude as float) as longitude
    from judged where reason is null
)
select tiploc, nlc, name, crs, cast(latitude as double) as latitude, cast(longitude as double) as longitude
from stations
where tiploc in (select regexp_extract(path, '^/station/([^/]+)$', 1) from api_requests
                 where regexp_full_match(path, '/station/[^/]+'))
