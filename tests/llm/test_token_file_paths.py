"""Where token files can lie."""

from __future__ import annotations

import pytest
from pyarrow import fs

from tillsight.llm import token_files


@pytest.mark.parametrize("path", ["/data/x.bin", "file:/data/x.bin", "file:///data/x.bin"])
def test_local_paths(path):
    system, name = token_files.filesystem(path)
    assert isinstance(system, fs.LocalFileSystem) and name == "/data/x.bin"


def test_object_stores_go_by_the_name_that_arrow_knows(monkeypatch):
    class Known:
        from_uri = staticmethod(lambda uri: ("system", uri))

    monkeypatch.setattr(token_files.fs, "FileSystem", Known)
    assert token_files.filesystem("s3a://bucket/x.bin") == ("system", "s3://bucket/x.bin")
    assert token_files.filesystem("hdfs://host/x.bin") == ("system", "hdfs://host/x.bin")
