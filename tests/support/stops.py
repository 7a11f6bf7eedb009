"""Fault injection helpers that fail a job just before or just after it publishes a table."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest import mock

import pytest

from tillhouse.tables import StoredTable

INJECTED_FAILURE_MESSAGE = "stopped by the test"


def fail_before_publish(table_name: str) -> AbstractContextManager:
    """Inject and expect a failure after the table's new files are written but before they are published."""
    return _inject_publish_failure(table_name, publishes=False)


def fail_after_publish(table_name: str) -> AbstractContextManager:
    """Inject and expect a failure after the table is published but before the job can record that elsewhere."""
    return _inject_publish_failure(table_name, publishes=True)


@contextmanager
def _inject_publish_failure(table_name: str, publishes: bool) -> Iterator[None]:
    original_publish = StoredTable.publish

    def failing_publish(table, base, written, notes):
        if written.spec.name != table_name or not written.writes:
            return original_publish(table, base, written, notes)
        if publishes:
            original_publish(table, base, written, notes)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(StoredTable, "publish", failing_publish), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
