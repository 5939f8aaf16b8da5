-- Persons aged 15 or less with a text line.
SELECT name, age, name || ' age : ' || age AS line FROM persons WHERE age <= 15
