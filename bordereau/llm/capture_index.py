"""A two-level capture index: sorted lines in compressed blocks, plus a sparse block index.

Each line holds a URL key with the host reversed, a timestamp and JSON, as in CDXJ. The sorted lines
are split into parts, one per task. Each part has a file of gzip blocks and a block index with the
first line and byte range of each block. A lookup binary-searches the parts' first lines, one block
index and one block, and reads only that block's bytes.
"""

import gzip
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql import functions as F

from bordereau.llm.warc_format import compress

# Skips the scheme, user info and leading www; captures the host, port, path and query.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"(\[[^\]]*\]|[^/?#:]*)(?::(?:80|443)(?=[/?#]|$))?([^/?#]*)/?([^?#]*)\??([^#]*)"
)
_MANIFEST = "manifest.json"


def url_key(url: Column) -> Column:
    """The key that sorts a site's pages together: ``com,example)/a?x=1&y=2``.

    Case, scheme, user, a leading ``www``, a default port, the order of the parameters and the
    fragment make no difference. Any text has a key.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    sorted_query = F.nullif(
        F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
    )
    return F.concat_ws(
        "?", F.concat(reversed_host, port, F.lit(")/"), path), sorted_query
    )


class StorageFolder:
    """A folder on any Arrow-supported filesystem, with an LRU cache of open file handles."""

    def __init__(self, uri: str):
        self._files, self._root = FileSystem.from_uri(uri)
        self._open = lru_cache(32)(self._files.open_input_file)

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing, creating parent directories as needed."""
        path = f"{self._root}/{name}"
        self._files.create_dir(path.rpartition("/")[0])
        return self._files.open_output_stream(path, compression=None)

    def read_range(self, name: str, offset: int, length: int) -> bytes:
        """Read ``length`` bytes from a file, starting at ``offset``."""
        return self._open(f"{self._root}/{name}").read_at(length, offset)

    def write_json(self, name: str, value: object) -> None:
        """Write a small value to a JSON file."""
        with self.create(name) as file:
            file.write(json.dumps(value).encode())

    def read_json(self, name: str) -> dict:
        """Read a value written by :meth:`write_json`."""
        with self._files.open_input_stream(f"{self._root}/{name}") as file:
            return json.loads(file.read())


def write_part(
    folder: StorageFolder, lines: Iterable[str], lines_per_block: int
) -> dict[str, str]:
    """Write one or more sorted lines to a uniquely named part and return its manifest entry."""
    name = f"index/{uuid.uuid4().hex}"
    first_lines, offsets = [], [0]
    with folder.create(f"{name}.cdxj.gz") as file:
        for block in batched(lines, lines_per_block):
            file.write(compress("".join(f"{line}\n" for line in block).encode()))
            first_lines.append(block[0])
            offsets.append(file.tell())
    folder.write_json(f"{name}.json", {"first_lines": first_lines, "offsets": offsets})
    return {"first_line": first_lines[0], "name": name}


def publish_manifest(
    folder: StorageFolder, parts: list[dict[str, str]], timestamp: str
) -> None:
    """Commit the index by writing its manifest. Files from failed task attempts are not listed."""
    sorted_parts = sorted(parts, key=lambda part: part["first_line"])
    folder.write_json(_MANIFEST, {"timestamp": timestamp, "parts": sorted_parts})


class CaptureIndex:
    """A reader for a published index. Lookups in sorted order read each block only once."""

    def __init__(self, folder: StorageFolder):
        manifest = folder.read_json(_MANIFEST)
        self.timestamp = manifest["timestamp"]
        self._folder = folder
        self._names = [part["name"] for part in manifest["parts"]]
        self._first_lines = [part["first_line"] for part in manifest["parts"]]
        self._directory = lru_cache(2)(lambda name: folder.read_json(f"{name}.json"))
        self._block = lru_cache(2)(self._read_block)

    def starting_with(self, prefix: str) -> Iterator[str]:
        """Yield the lines that start with ``prefix``, in sorted order."""
        for part_no in _find_prefix_range(self._first_lines, prefix):
            name = self._names[part_no]
            for block_no in _find_prefix_range(
                self._directory(name)["first_lines"], prefix
            ):
                lines = self._block(name, block_no)
                candidates = (
                    lines[line_no] for line_no in _find_prefix_range(lines, prefix)
                )
                yield from (line for line in candidates if line.startswith(prefix))

    def _read_block(self, name: str, block_no: int) -> list[str]:
        start, end = self._directory(name)["offsets"][block_no : block_no + 2]
        gzip_member = self._folder.read_range(f"{name}.cdxj.gz", start, end - start)
        return gzip.decompress(gzip_member).decode().split("\n")[:-1]


def _find_prefix_range(first_lines: list[str], prefix: str) -> range:
    """Return the indices of sorted chunks that may match ``prefix``, given their first lines."""
    start = bisect_left(first_lines, prefix)
    stop = bisect_left(
        first_lines, True, start, key=lambda line: not line.startswith(prefix)
    )
    return range(max(start - 1, 0), stop)
