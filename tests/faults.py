"""Fault injection helpers for testing job recovery."""

import itertools
from unittest import mock

from tallyhouse.sources.folders import Folder


class Stopped(Exception):
    """Raised to simulate a process crash."""


def inject_publish_failure(fail_on_call: int, published: bool):
    """Simulate a crash at a job's nth commit: just after it if ``published``, else just before."""
    publish = Folder.add_text
    call_counter = itertools.count(1)

    def publish_or_fail(folder, name, text):
        should_fail = next(call_counter) == fail_on_call
        if published or not should_fail:
            publish(folder, name, text)
        if should_fail:
            raise Stopped

    return mock.patch.object(Folder, "add_text", publish_or_fail)


def simulate_shuffle_loss(spark) -> None:
    """Unregister all shuffle outputs, as happens when the executor that holds them is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
