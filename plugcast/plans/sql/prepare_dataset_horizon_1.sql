{prepared:1}
SELECT * FROM prepared
