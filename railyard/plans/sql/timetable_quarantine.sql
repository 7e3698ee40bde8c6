-- Timetable rows with a boolean that is not exactly 'true' or 'false', or no rid or toc.
    select file_name, file_position, rid, 'is_passenger_svc' as field, is_passenger_svc as value from timetable_journeys
    where is_passenger_svc is not null and is_passenger_svc not in ('true', 'false')
union all
    select file_name, file_position, rid, 'deleted' as field, deleted as value from timetable_journeys
    where deleted is not null and deleted not in ('true', 'false')
union all
    select file_name, file_position, rid, 'is_charter' as field, is_charter as value from timetable_journeys
    where is_charter is not null and is_charter not in ('true', 'false')
union all
    select file_name, file_position, rid, 'rid' as field, cast(null as varchar) as value from timetable_journeys
    where rid is null
union all
    select file_name, file_position, rid, 'toc' as field, cast(null as varchar) as value from timetable_journeys
    where toc is null
union all
    select distinct file_name, file_position, rid, 'or_stops.can' as field, s.can as value
    from (select file_name, file_position, rid, unnest(or_stops) as s from timetable_journeys)
    where s.can is not null and s.can not in ('true', 'false')
union all
    select distinct file_name, file_position, rid, 'opor_stops.can' as field, s.can as value
    from (select file_name, file_position, rid, unnest(opor_stops) as s from timetable_journeys)
    where s.can is not null and s.can not in ('true', 'false')
union all
    select distinct file_name, file_position, rid, 'ip_stops.can' as field, s.can as value
    from (select file_name, file_position, rid, unnest(ip_stops) as s from timetable_journeys)
    where s.can is not null and s.can not in ('true', 'false')
union all
    select distinct file_name, file_position, rid, 'opip_stops.can' as field, s.can as value
    from (select file_name, file_position, rid, unnest(opip_stops) as s from timetable_journeys)
    where s.can is not null and s.can not in ('true', 'false')
union all
    select distinct file_name, file_position, rid, 'pp_stops.can' as field, s.can as value
    from (select file_name, file_position, rid, unnest(pp_stops) as s from timetable_journeys)
    where s.can is not null and s.can not in ('true', 'false')
union all
    select distinct file_name, file_position, rid, 'dt_stops.can' as field, s.can as value
    from (select file_name, file_position, rid, unnest(dt_stops) as s from timetable_journeys)
    where s.can is not null and s.can not in ('true', 'false')
union all
    select distinct file_name, file_position, rid, 'opdt_stops.can' as field, s.can as value
    from (select file_name, file_position, rid, unnest(opdt_stops) as s from timetable_journeys)
    where s.can is not null and s.can not in ('true', 'false')
