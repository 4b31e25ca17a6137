WITH
{{shared/days}}
SELECT * FROM days
