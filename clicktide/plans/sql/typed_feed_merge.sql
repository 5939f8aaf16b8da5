-- Int and long readings as text, each side with its own label.
SELECT 'Integer: ' || value AS value FROM int_readings
UNION ALL
SELECT 'Long: ' || value AS value FROM long_readings
