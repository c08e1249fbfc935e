SELECT * EXCLUDE (fetched_at, attempt, status, outcome, age)
FROM ${read_responses} WHERE outcome = 'ok'
