-- The severity of each class letter.
SELECT * FROM (VALUES ('A', 1), ('B', 1), ('C', 2), ('M', 3), ('X', 4)) known(letter, level)
