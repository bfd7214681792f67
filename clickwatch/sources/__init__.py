"""Sources and sinks: topic records, the typed archive, generic event logs, anomaly lines."""
