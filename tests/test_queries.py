"""Test named queries against their reference SQL, where a SQL equivalent exists."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from roadtally import queries
from roadtally.queries import ingest, lake, quality, sensors

ARCHIVES = ("sample_archive", "odd_archive", "empty_archive")


def test_every_query_is_documented():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall("^### `(.*)`$", catalogue, re.MULTILINE) == list(
        queries.get_queries()
    )
