"""Independent steps of a load do not wait for each other."""

from threading import Barrier

from mediaflow.plans.ingest import run_together


def test_steps_run_at_the_same_time(spark):
    both = Barrier(2, timeout=30)  # broken if the second step starts only after the first

    def step(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    assert run_together(spark, {"a": lambda: step(3), "b": lambda: step(5)}) == {"a": 3, "b": 5}
