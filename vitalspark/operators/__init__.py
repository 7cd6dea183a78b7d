"""DataFrame-to-DataFrame operators: cleaning, features, profiling, windows, scoring, alerts and reports."""
