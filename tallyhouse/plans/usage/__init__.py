"""Platform cost and usage analysis based on metering logs and query history."""
