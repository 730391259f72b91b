"""Test that concurrent steps inherit isolated copies of the caller's Spark local properties."""

from functools import partial
from threading import Barrier

from docktide.threads import run_concurrently


def test_local_properties_are_inherited_and_isolated_per_step(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name: str) -> tuple[str, str]:
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("caller"), sc.getLocalProperty("step")

    sc.setLocalProperty("caller", "hourly")
    try:
        results = run_concurrently(
            spark, partial(run_step, "rows"), partial(run_step, "catalog")
        )
    finally:
        sc.setLocalProperty("caller", None)
    assert results == [("hourly", "rows"), ("hourly", "catalog")]
