SELECT * FROM {{series_points}}
