import pytest
from hypothesis import HealthCheck, settings

from quayline.llm import corpus

settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture
def settled_plans(monkeypatch):
    """Capture the physical plan of every intermediate table that an operator materializes."""
    plans = []
    original_materialize = corpus.materialize

    def record_and_materialize(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df, **options)

    monkeypatch.setattr(corpus, "materialize", record_and_materialize)
    return plans
