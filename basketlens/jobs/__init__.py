"""Batch job entry points that run multi-step pipelines and write the results to an output directory."""
