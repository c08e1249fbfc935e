-- The 37 month starts that end with the given one.
SELECT (DATE $1 - to_months(age::INTEGER))::DATE AS period_start FROM range(37) AS ages(age)
