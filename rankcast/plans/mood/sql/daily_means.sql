SELECT
    person_id,
    logged_at::DATE AS log_date,
    avg(reading) FILTER (variable_name = 'activity') AS activity,
    avg(reading) FILTER (variable_name = 'appCat.builtin') AS appcat_builtin,
    avg(reading) FILTER (variable_name = 'appCat.communication') AS appcat_communication,
    avg(reading) FILTER (variable_name = 'appCat.entertainment') AS appcat_entertainment,
    avg(reading) FILTER (variable_name = 'appCat.finance') AS appcat_finance,
    avg(reading) FILTER (variable_name = 'appCat.game') AS appcat_game,
    avg(reading) FILTER (variable_name = 'appCat.office') AS appcat_office,
    avg(reading) FILTER (variable_name = 'appCat.other') AS appcat_other,
    avg(reading) FILTER (variable_name = 'appCat.social') AS appcat_social,
    avg(reading) FILTER (variable_name = 'appCat.travel') AS appcat_travel,
    avg(reading) FILTER (variable_name = 'appCat.unknown') AS appcat_unknown,
    avg(reading) FILTER (variable_name = 'appCat.utilities') AS appcat_utilities,
    avg(reading) FILTER (variable_name = 'appCat.weather') AS appcat_weather,
    avg(reading) FILTER (variable_name = 'call') AS "call",
    avg(reading) FILTER (variable_name = 'feel.energy') AS feel_energy,
    avg(reading) FILTER (variable_name = 'feel.pleasure') AS feel_pleasure,
    avg(reading) FILTER (variable_name = 'mood') AS mood,
    avg(reading) FILTER (variable_name = 'screen') AS screen,
    avg(reading) FILTER (variable_name = 'sms') AS sms
FROM ${readings}
WHERE reading IS NOT NULL AND variable_name IN ${known_variables}
GROUP BY ALL
