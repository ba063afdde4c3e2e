SELECT * FROM demand_cube
