SELECT person_id, log_date, CASE
    WHEN 4 * count(COLUMNS(* EXCLUDE (person_id, log_date))) OVER () > 3 * count(*) OVER ()
    THEN coalesce(COLUMNS(* EXCLUDE (person_id, log_date)), median(COLUMNS(* EXCLUDE (person_id, log_date))) OVER ())
END
FROM ${daily_means}
