WITH units AS {unit_ages}
SELECT * FROM {survival}
