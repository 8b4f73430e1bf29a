SELECT CAST(json_object(
           'timestep_time', timestep_time, 'vehicle_id', vehicle_id, 'vehicle_speed', vehicle_speed,
           'vehicle_x', vehicle_x, 'vehicle_y', vehicle_y, 'vehicle_CO', vehicle_co,
           'vehicle_CO2', vehicle_co2, 'vehicle_HC', vehicle_hc, 'vehicle_PMx', vehicle_pmx,
           'vehicle_noise', vehicle_noise, 'vehicle_waiting', vehicle_waiting, 'location_id', location_id
       ) AS VARCHAR) AS payload, *
FROM readings
