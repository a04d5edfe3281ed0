"""Machine learning models for imputing missing request data and forecasting demand."""
