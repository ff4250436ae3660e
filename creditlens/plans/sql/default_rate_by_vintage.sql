-- Loans, defaults and default rate by creation year and product.
WITH {base}
SELECT CAST(year(created_at) AS INTEGER) AS vintage, product_id, count(*) AS loans,
       CAST(sum(def_ind) AS BIGINT) AS defaults, sum(def_ind) / count(*) AS default_rate
FROM base GROUP BY 1, 2
