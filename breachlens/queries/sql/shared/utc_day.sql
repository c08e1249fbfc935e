timezone('UTC', $1)::DATE
