"""Direct file I/O from tasks to shared storage, for formats that Spark does not support.

Each task attempt writes to a unique file name, then either returns that name in its result or moves
the completed file into place. Either way, readers never see partial output from a failed or
speculative attempt.
"""

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs


def unique_file_name(suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{uuid.uuid4().hex}{suffix}"


def open_output_stream(location: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    file_system, path = _resolve_filesystem(location)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def publish(location: str, content: bytes) -> None:
    """Write a file atomically unless it exists. All attempts must write identical content."""
    file_system, path = _resolve_filesystem(location)
    if not file_system.get_file_info(path).is_file:
        temp_suffix = f".{unique_file_name('.draft')}"
        with open_output_stream(location + temp_suffix) as file:
            file.write(content)
        file_system.move(path + temp_suffix, path)


def open_input_stream(location: str) -> pa.NativeFile:
    """Open a file for sequential reading."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_stream(path, compression=None)


def memory_map_file(location: str) -> pa.Buffer:
    """Memory-map a local file, or read a remote file into memory."""
    file_system, path = _resolve_filesystem(location)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        return file.read_buffer()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
