-- A percentile of the ascending list "sizes", interpolated in whole hundredths.
(
    sizes[$1 * (len(sizes) - 1) // 100 + 1] * (100 - $1 * (len(sizes) - 1) % 100)
    + coalesce(sizes[$1 * (len(sizes) - 1) // 100 + 2], 0) * ($1 * (len(sizes) - 1) % 100)
) / 100
