list_position([contains(lower(title), $1) FOR title IN header], true)
