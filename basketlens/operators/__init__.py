"""DataFrame-to-DataFrame operators for cleaning, profiling, business reports and features."""
