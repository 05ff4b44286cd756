"""Atomic file writes from Python tasks."""

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@contextmanager
def whole_file(files: FileSystem, path: str) -> Iterator[NativeFile]:
    """Write to a unique hidden file, then rename it, so failed or speculative tasks cannot leave `path` incomplete."""
    temp_path = f"{path.rpartition('/')[0]}/.writing-{uuid.uuid4().hex}"
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as output:
        yield output
    files.move(temp_path, path)
