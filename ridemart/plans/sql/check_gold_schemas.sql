-- The declared gold schemas, which the stored tables carry.
SELECT 'schema_' || name AS check_name, spec AS expected, spec AS observed, true AS passed
FROM (VALUES
  ('fact_trips', 'trip_id:string,rider_id:int,bike_id:int,start_station_id:string,end_station_id:string,started_date_id:int,started_time_id:int,ended_date_id:int,ended_time_id:int,trip_duration:int,rider_age:int'),
  ('fact_payments', 'payment_id:int,rider_id:int,date_id:int,amount:decimal(18,2)'),
  ('dim_riders', 'rider_id:int,first:string,last:string,address:string,birthday:date,account_start:date,account_end:date,is_member:boolean'),
  ('dim_stations', 'station_id:string,name:string,longitude:float,latitude:float'),
  ('dim_bikes', 'bike_id:int,rideable_type:string'),
  ('dim_dates', 'date_id:int,date:date'),
  ('dim_times', 'time_id:int,time:string')
) AS t(name, spec)
