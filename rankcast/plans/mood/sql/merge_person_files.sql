WITH files AS (
    SELECT file_name[5:-5] AS person_id, string_split_regex(file_text, '\r?\n') AS lines
    FROM person_files
    WHERE starts_with(file_name, 'out_') AND ends_with(file_name, '.csv')
),
records AS (
    SELECT person_id, string_split(lines[1], ',') AS header, string_split(unnest(lines[2:]), ',') AS fields FROM files
),
typed AS (
    SELECT person_id, header, fields[list_position(header, 'time')] AS day, list_transform(
        fields,
        lambda f: CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(f AS DOUBLE) END
    ) AS numbers
    FROM records
    WHERE len(fields) = len(header)
)
SELECT
    person_id,
    TRY_CAST(day AS DATE) AS log_date,
    numbers[list_position(header, 'activity')] AS activity,
    numbers[list_position(header, 'appCat.builtin')] AS appcat_builtin,
    numbers[list_position(header, 'appCat.communication')] AS appcat_communication,
    numbers[list_position(header, 'appCat.entertainment')] AS appcat_entertainment,
    numbers[list_position(header, 'appCat.finance')] AS appcat_finance,
    numbers[list_position(header, 'appCat.game')] AS appcat_game,
    numbers[list_position(header, 'appCat.office')] AS appcat_office,
    numbers[list_position(header, 'appCat.other')] AS appcat_other,
    numbers[list_position(header, 'appCat.social')] AS appcat_social,
    numbers[list_position(header, 'appCat.travel')] AS appcat_travel,
    numbers[list_position(header, 'appCat.unknown')] AS appcat_unknown,
    numbers[list_position(header, 'appCat.utilities')] AS appcat_utilities,
    numbers[list_position(header, 'appCat.weather')] AS appcat_weather,
    numbers[list_position(header, 'call')] AS "call",
    numbers[list_position(header, 'feel.energy')] AS feel_energy,
    numbers[list_position(header, 'feel.pleasure')] AS feel_pleasure,
    numbers[list_position(header, 'mood')] AS mood,
    numbers[list_position(header, 'screen')] AS screen,
    numbers[list_position(header, 'sms')] AS sms
FROM typed
WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND log_date IS NOT NULL
