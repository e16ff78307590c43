SELECT * FROM {{panel_points}}
