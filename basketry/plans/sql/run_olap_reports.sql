SELECT * FROM validate_cube
