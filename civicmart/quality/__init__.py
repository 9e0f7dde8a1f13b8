"""Data quality checks for models, payloads and polling. Checks report problems without removing bad data."""
