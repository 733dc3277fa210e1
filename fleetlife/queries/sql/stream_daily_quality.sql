SELECT dataset, CAST(coalesce(sent_at, received_at) AS DATE) AS day, count(*) AS n_messages,
       count(DISTINCT unit_id) AS n_units,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS n_late,
       count(*) FILTER (unit_id IS NULL OR cycle IS NULL) AS n_null_keys,
       CAST(sum(len(list_filter(content, lambda x: x IS NULL OR isnan(x)))) AS BIGINT)
           AS n_null_values
FROM (SELECT DISTINCT ON (message_id) *, [*COLUMNS('^(setting|sensor)_')] AS content
      FROM reading_feed)
GROUP BY ALL
