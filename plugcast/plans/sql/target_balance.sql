{prepared:4}
SELECT plug_future, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM prepared GROUP BY plug_future
