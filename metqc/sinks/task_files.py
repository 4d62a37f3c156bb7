"""Exact-name files written by the tasks themselves.

Each group of rows (one output file) is written by the task that holds it, through a PyArrow
file system resolved from the output URI (local paths, HDFS, object stores). The driver only
plans the job: no per-file rename loop, and the checksum is computed while the bytes are made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd


def filesystem_of(uri: str):
    """The PyArrow file system of a URI or local path, and the path within it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return fs.LocalFileSystem(), path
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def write_text_file(uri_dir: str, name: str, lines: list[str], line_sep: str, overwrite: bool) -> tuple[bool, str, int]:
    """Write ``lines`` to ``<uri_dir>/<name>`` unless it exists and ``overwrite`` is false.

    Returns ``(written, md5 of the file's bytes, size)``; when skipped, the checksum is of the
    existing file.
    """
    from pyarrow import fs

    filesystem, base = filesystem_of(uri_dir)
    path = f"{base.rstrip('/')}/{name}"
    exists = filesystem.get_file_info(path).type != fs.FileType.NotFound
    if exists and not overwrite:
        with filesystem.open_input_stream(path) as f:
            data = f.read()
        return False, hashlib.md5(data).hexdigest(), len(data)
    data = "".join(line + line_sep for line in lines).encode("utf-8")
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    tmp = f"{path}.tmp-{hashlib.md5(data).hexdigest()[:8]}"
    with filesystem.open_output_stream(tmp) as f:
        f.write(data)
    filesystem.move(tmp, path)
    return True, hashlib.md5(data).hexdigest(), len(data)


def existing_names(uri_dir: str) -> set[str]:
    """Names of the files in a folder, which may not exist."""
    from pyarrow import fs

    filesystem, base = filesystem_of(uri_dir)
    return {f.base_name for f in filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))}


def group_writer(uri_dir: str, name_col: str, order_col: str, text_col: str, line_sep: str, overwrite: bool, facts: Sequence[str] = ()):
    """An ``applyInPandas`` function writing one file per group; yields ``file_name, written, md5, n_bytes``.

    The columns in ``facts``, which are the same in all rows of a file, are returned before these.

    Unless ``overwrite`` is set, files that exist now are kept. What to keep is settled before
    the job starts, so a task that is tried again still writes its file and says so.
    """
    kept = set() if overwrite else existing_names(uri_dir)

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col, na_position="first", kind="stable")
        name = pdf[name_col].iloc[0]
        written, md5, size = write_text_file(uri_dir, name, pdf[text_col].tolist(), line_sep, name not in kept)
        result = pd.DataFrame({"file_name": [name], "written": [written], "md5": [md5], "n_bytes": [size]})
        return pd.concat([pdf[list(facts)].iloc[:1].reset_index(drop=True), result], axis=1)

    return write
