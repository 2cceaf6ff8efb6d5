"""Fault injection that simulates a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_at(
    directory: str, label: str = "", *, after_writing: bool = False
) -> Iterator[None]:
    """Fail the first Parquet write under `directory` whose path ends with `label`, and assert that the block raises."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str, **options) -> None:
        should_fail = f"/{directory}/" in path and path.endswith(label)
        if after_writing or not should_fail:
            original_write(writer, path, **options)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield
