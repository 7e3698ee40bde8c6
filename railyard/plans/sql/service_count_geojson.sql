-- One map feature per station with its number of planned stop rows.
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
),
kept as (
    select *, cast(substr(file_name, 1, 10) as date) as file_date
    from timetable_journeys
    where regexp_full_match(file_name, '\d{4}-\d{2}-\d{2}.*')
      and coalesce(is_passenger_svc in ('true', 'false'), true) and coalesce(deleted in ('true', 'false'), true) and coalesce(is_charter in ('true', 'false'), true) and rid is not null and toc is not null and len(list_filter(or_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(opor_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(ip_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(opip_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(pp_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(dt_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0 and len(list_filter(opdt_stops, lambda s: s.can is not null and s.can not in ('true', 'false'))) = 0
      and coalesce(is_passenger_svc, 'true') = 'true'
      and regexp_full_match(ssd, '\d{4}-\d{2}-\d{2}')
      and try_cast(ssd as date) = cast(substr(file_name, 1, 10) as date)
),
elements as (
    select rid, ssd, file_date, file_position, 'OR' as stop_type, 0 as kind_no, i as list_index, s
    from (select rid, ssd, file_date, file_position, unnest(or_stops) as s, unnest(range(len(or_stops))) as i from kept)
    union all
    select rid, ssd, file_date, file_position, 'OPOR' as stop_type, 1 as kind_no, i as list_index, s
    from (select rid, ssd, file_date, file_position, unnest(opor_stops) as s, unnest(range(len(opor_stops))) as i from kept)
    union all
    select rid, ssd, file_date, file_position, 'IP' as stop_type, 2 as kind_no, i as list_index, s
    from (select rid, ssd, file_date, file_position, unnest(ip_stops) as s, unnest(range(len(ip_stops))) as i from kept)
    union all
    select rid, ssd, file_date, file_position, 'OPIP' as stop_type, 3 as kind_no, i as list_index, s
    from (select rid, ssd, file_date, file_position, unnest(opip_stops) as s, unnest(range(len(opip_stops))) as i from kept)
    union all
    select rid, ssd, file_date, file_position, 'PP' as stop_type, 4 as kind_no, i as list_index, s
    from (select rid, ssd, file_date, file_position, unnest(pp_stops) as s, unnest(range(len(pp_stops))) as i from kept)
    union all
    select rid, ssd, file_date, file_position, 'DT' as stop_type, 5 as kind_no, i as list_index, s
    from (select rid, ssd, file_date, file_position, unnest(dt_stops) as s, unnest(range(len(dt_stops))) as i from kept)
    union all
    select rid, ssd, file_date, file_position, 'OPDT' as stop_type, 6 as kind_no, i as list_index, s
    from (select rid, ssd, file_date, file_position, unnest(opdt_stops) as s, unnest(range(len(opdt_stops))) as i from kept)
),
planned as (
    select ((cast(date_diff('day', date '1970-01-01', file_date) as bigint) << 47)
            + (cast(file_position as bigint) << 23) + (cast(kind_no as bigint) << 20) + cast(list_index as bigint)) as id,
           rid as journey_id, stop_type, s.tpl as station_tiploc,
           case when stop_type in ('OR', 'IP', 'DT', 'OPOR', 'OPIP', 'OPDT') then case when regexp_full_match(s.wta, '\d{1,2}:\d{2}(:\d{2})?') then cast(split_part(s.wta, ':', 1) as int) * 3600 + cast(split_part(s.wta, ':', 2) as int) * 60 + coalesce(cast(nullif(split_part(s.wta, ':', 3), '') as int), 0) end end as working_arrival,
           case when stop_type in ('OR', 'IP', 'DT', 'OPOR', 'OPIP', 'OPDT') then case when regexp_full_match(s.wtd, '\d{1,2}:\d{2}(:\d{2})?') then cast(split_part(s.wtd, ':', 1) as int) * 3600 + cast(split_part(s.wtd, ':', 2) as int) * 60 + coalesce(cast(nullif(split_part(s.wtd, ':', 3), '') as int), 0) end end as working_departure,
           case when stop_type in ('PP') then case when regexp_full_match(s.wtp, '\d{1,2}:\d{2}(:\d{2})?') then cast(split_part(s.wtp, ':', 1) as int) * 3600 + cast(split_part(s.wtp, ':', 2) as int) * 60 + coalesce(cast(nullif(split_part(s.wtp, ':', 3), '') as int), 0) end end as working_passing,
           case when stop_type in ('OR', 'IP', 'DT') then case when regexp_full_match(s.pta, '\d{1,2}:\d{2}(:\d{2})?') then cast(split_part(s.pta, ':', 1) as int) * 3600 + cast(split_part(s.pta, ':', 2) as int) * 60 + coalesce(cast(nullif(split_part(s.pta, ':', 3), '') as int), 0) end end as public_arrival,
           case when stop_type in ('OR', 'IP', 'DT') then case when regexp_full_match(s.ptd, '\d{1,2}:\d{2}(:\d{2})?') then cast(split_part(s.ptd, ':', 1) as int) * 3600 + cast(split_part(s.ptd, ':', 2) as int) * 60 + coalesce(cast(nullif(split_part(s.ptd, ':', 3), '') as int), 0) end end as public_departure,
           cast(null as int) as public_passing,
           coalesce(s.can = 'true', false) as cancelled, s.plat as platform,
           cast(null as int) as actual_arrival, cast(null as int) as actual_departure, cast(null as int) as actual_passing,
           cast(ssd as date) as service_date
    from elements where s.tpl in (select tiploc from stations)
)
select st.tiploc as id, [cast(st.longitude as double), cast(st.latitude as double)] as coordinates,
       (select count(*) from planned p where p.station_tiploc = st.tiploc) as value
from stations st
