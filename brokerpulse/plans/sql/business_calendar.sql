-- uses: calendar_days
SELECT day FROM calendar_days WHERE isodow(day) <= 5
EXCEPT
SELECT holiday_date FROM code_lists WHERE list_name = 'holiday'
