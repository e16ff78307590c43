SELECT * FROM {{panel_points}} WHERE sensor_name = 'orientation'
