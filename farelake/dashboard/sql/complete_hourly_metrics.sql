SELECT * FROM complete_january_hours
