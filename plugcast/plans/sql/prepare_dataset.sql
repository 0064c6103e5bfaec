{prepared:4}
SELECT * FROM prepared
