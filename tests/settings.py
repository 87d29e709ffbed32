"""Spark session settings shared across tests."""

# Simulate large inputs by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
