SELECT * FROM point_weather
