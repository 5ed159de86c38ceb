-- shared
SELECT * FROM profile
