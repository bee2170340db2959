"""Fault injection that simulates an application crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shelfcast.sources import files


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to ``table``, fail the next once its files are written, and expect the block to raise."""
    original_publish = files.publish_text
    commit_paths = []

    def publish_or_fail(spark, path, text):
        if f"/{table}/commits/" in path:
            commit_paths.append(path)
            if len(commit_paths) > after:
                raise RuntimeError("stopped on purpose")
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "publish_text", publish_or_fail)
        yield
