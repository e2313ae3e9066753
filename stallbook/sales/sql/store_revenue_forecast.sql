-- The normal equations in whole cents: slope and intercept are fractions over one determinant.
-- with mart/mart_sales
WITH points AS (
    SELECT store_id, rank() OVER (PARTITION BY store_id ORDER BY sale_month) AS x,
           (sum(amount) * 100)::HUGEINT AS y
    FROM mart_sales GROUP BY store_id, sale_month
), solved AS (
    SELECT store_id, count(*) AS n,
           nullif(100 * (n * sum(x * x) - sum(x) * sum(x)), 0) AS det,
           n * sum(x * y) - sum(x) * sum(y) AS b,
           sum(y) * sum(x * x) - sum(x) * sum(x * y) AS a,
           a + b * (n + 1) AS f
    FROM points GROUP BY store_id
)
SELECT store_id, n::INT AS months,
       (sign(b) * ((2 * abs(b) + det) // (2 * det)))::DECIMAL(38, 0) AS slope,
       (sign(a) * ((2 * abs(a) + det) // (2 * det)))::DECIMAL(38, 0) AS intercept,
       (sign(f) * ((2 * abs(f) + det) // (2 * det)))::DECIMAL(38, 0) AS predicted_revenue
FROM solved
