"""Fault injection helpers that fail a job immediately before or after a commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tapemill.sources.store import TableStore

_MESSAGE = "stopped by the test"


@contextmanager
def stop_before_commit():
    """Inject and expect a failure after the job writes its files but before it commits them."""
    with patch.object(TableStore, "commit", side_effect=RuntimeError(_MESSAGE)):
        with pytest.raises(Exception, match=_MESSAGE):
            yield


@contextmanager
def stop_after_commit():
    """Inject and expect a failure after a commit succeeds but before it is acknowledged to the caller."""
    original_commit = TableStore.commit

    def commit_and_fail(*args):
        original_commit(*args)
        raise RuntimeError(_MESSAGE)

    with patch.object(TableStore, "commit", commit_and_fail), pytest.raises(
        Exception, match=_MESSAGE
    ):
        yield
