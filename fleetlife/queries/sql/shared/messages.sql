-- Each feed message once, with non-finite values as null.
SELECT DISTINCT ON (message_id) message_id, sent_at, received_at, dataset, unit_id, cycle,
       CASE WHEN isfinite(COLUMNS('^(?:setting|sensor).*'))
            THEN COLUMNS('^(?:setting|sensor).*') END AS "\0"
FROM reading_feed
