SELECT dataset, unit_id, count(*) AS n_cycles, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
       last_cycle - first_cycle + 1 - n_cycles AS n_missing,
       count(*) FILTER (n_messages > 1) AS n_revised, max(received) AS last_received_at
FROM (SELECT dataset, unit_id, cycle, count(*) AS n_messages, max(received_at) AS received
      FROM {messages} WHERE unit_id IS NOT NULL AND cycle IS NOT NULL GROUP BY ALL)
GROUP BY dataset, unit_id
