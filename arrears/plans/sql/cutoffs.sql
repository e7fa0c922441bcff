SELECT (i + 1)::INT AS step, 0.01e0 + i * 0.01e0 AS cutoff, round(cutoff, 2) AS threshold FROM range(50) AS steps(i)
