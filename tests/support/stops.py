"""Fault injection for simulating a job that fails mid-write."""

import itertools
from contextlib import contextmanager
from unittest import mock

from larder.sources.table import Table


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at_write(number: int):
    """Fail the write at the given zero-based index, leaving data files but no _SUCCESS marker."""
    original_write = Table._write
    write_counter = itertools.count()

    def write_or_fail(table, df, kind):
        if next(write_counter) != number:
            return original_write(table, df, kind)
        commit_dir = f"{table.location}/commit={table.next_commit():010d}-{kind}"
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        df.write.save(commit_dir, table.file_format, **write_options)
        raise InjectedFailure(commit_dir)

    with mock.patch.object(Table, "_write", write_or_fail):
        yield
