"""Detection rules, KPIs, the alert explorer, profiling and data-quality queries."""
