SELECT * FROM slot_rollup
