"""Fault injection that crashes a job after each of its writes in turn."""

from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter


class SimulatedStop(Exception):
    """Raised to simulate an application crash."""


def run_with_injected_failures(job: Callable[[], object], output_dir: str) -> int:
    """Rerun ``job``, failing after its first write under ``output_dir``, then its second, and so on.

    Returns the number of failures injected before a run completed.
    """
    original_write = DataFrameWriter.parquet
    for num_failures in count():
        write_counter = count()

        def write_then_fail(writer, path, *args, **kwargs):
            original_write(writer, path, *args, **kwargs)
            if path.startswith(output_dir) and next(write_counter) == num_failures:
                raise SimulatedStop(path)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_then_fail)
            try:
                job()
                return num_failures
            except Exception as error:
                # A streaming query only exposes its batch handler's exception in the error message.
                if not isinstance(error, SimulatedStop) and "SimulatedStop" not in str(
                    error
                ):
                    raise
