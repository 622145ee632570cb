"""Road telemetry analytics on PySpark: from raw speed responses to maps, alerts and forecasts."""

__version__ = "0.1.0"
