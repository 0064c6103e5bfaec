{prepared:4}
SELECT *, CAST(timestamp AS DATE) AS date FROM prepared
