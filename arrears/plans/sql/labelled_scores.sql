SELECT * FROM backtest_scores WHERE label IN (0, 1) AND NOT isnan(score)
