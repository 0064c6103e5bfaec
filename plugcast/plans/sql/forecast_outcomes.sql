{outcomes}
SELECT * FROM outcomes
