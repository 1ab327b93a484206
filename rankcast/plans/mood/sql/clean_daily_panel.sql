SELECT
    person_id,
    log_date,
    coalesce(activity, median(activity) OVER person) AS activity,
    coalesce(appcat_builtin, 0) AS appcat_builtin,
    coalesce(appcat_communication, 0) AS appcat_communication,
    coalesce(appcat_entertainment, 0) AS appcat_entertainment,
    coalesce(appcat_other, 0) AS appcat_other,
    coalesce(appcat_social, 0) AS appcat_social,
    coalesce("call", 0) AS "call",
    coalesce(feel_energy, median(feel_energy) OVER person) AS feel_energy,
    coalesce(feel_pleasure, median(feel_pleasure) OVER person) AS feel_pleasure,
    coalesce(mood, median(mood) OVER person) AS mood,
    coalesce(screen, median(screen) OVER person) AS screen,
    coalesce(sms, 0) AS sms
FROM ${daily_means}
WHERE list_count([activity, "call", mood, screen]) >= 2 AND list_count([
    appcat_builtin, appcat_communication, appcat_entertainment, appcat_finance, appcat_game, appcat_office,
    appcat_travel, appcat_unknown, appcat_utilities, appcat_weather
]) >= 1
WINDOW person AS (PARTITION BY person_id)
