"""Configure Hypothesis to use deterministic examples and tolerate slowdowns caused by a busy Spark session."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "corpus",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")
