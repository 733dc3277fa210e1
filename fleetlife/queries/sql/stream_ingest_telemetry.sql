SELECT file_name, n_accepted, n_rejected, n_blank, coalesce(n_null, 0) AS n_null,
       coalesce(n_units, 0) AS n_units, max_cycle
FROM (SELECT file_name, count(*) FILTER (outcome = 'accepted') AS n_accepted,
             count(*) FILTER (outcome NOT IN ('accepted', 'blank')) AS n_rejected,
             count(*) FILTER (outcome = 'blank') AS n_blank
      FROM {checked_lines} GROUP BY ALL)
LEFT JOIN (SELECT file_name, count(*) - count(x) AS n_null, count(DISTINCT unit_id) AS n_units,
                  max(cycle) AS max_cycle
           FROM {line_values} GROUP BY ALL) USING (file_name)
