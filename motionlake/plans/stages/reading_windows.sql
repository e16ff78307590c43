SELECT record_offset, position, sensor_time, startdate, enddate FROM {{windowed_log}}
