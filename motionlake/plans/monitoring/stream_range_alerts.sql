SELECT * FROM {{range_violations}}
