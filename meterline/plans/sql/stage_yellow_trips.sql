WITH {staged_yellow}
SELECT * FROM stg_yellow
