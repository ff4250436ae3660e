-- Six-month average, F3M/L3M means, trend, max, min and volatility of SGD statement amounts per base loan.
WITH {base}, {rollup}, {bank_features}
SELECT * EXCLUDE (created_at) FROM bank_features
