-- The development population with its default flag.
WITH {base}
SELECT * FROM base
