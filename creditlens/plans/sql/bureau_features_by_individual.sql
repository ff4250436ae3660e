-- The five bureau features per base loan and individual.
WITH {base}, {bureau_parse}, {bureau_features}
SELECT * FROM per_individual
