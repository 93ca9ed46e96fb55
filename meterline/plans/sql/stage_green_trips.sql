WITH {staged_green}
SELECT * FROM stg_green
