-- Telemetry lines with their tokens, the place of the first invalid one, and their outcome.
SELECT *, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS tokens,
       list_position(list_transform(tokens, lambda t, i:
           t IN ('NA', 'NaN') OR CASE
               WHEN i <= 2 THEN regexp_full_match(t, '[+-]?[0-9]+')
                   AND TRY_CAST(t AS BIGINT) IS NOT NULL
               ELSE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)
           END), false) AS culprit,
       CASE WHEN len(tokens) = 0 THEN 'blank'
            WHEN len(tokens) > 26 THEN 'too_many_fields'
            WHEN culprit <= 2 THEN 'bad_integer'
            WHEN culprit > 2 THEN 'bad_number'
            ELSE 'accepted' END AS outcome
FROM telemetry_lines
