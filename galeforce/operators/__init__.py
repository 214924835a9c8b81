"""DataFrame -> DataFrame operators: quality gate, cleaning, statistics, anomalies, reports."""
