"""Time series, spatial and machine learning analysis of weather data."""
