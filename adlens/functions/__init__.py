"""Column expressions: blank tests, JDK-compatible parsing, KPI rules, device IDs, labels and geohash."""
