SELECT * FROM {forecast_outcomes}
