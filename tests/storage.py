"""Helpers for inspecting job output and simulating the on-disk state after a crash."""

from __future__ import annotations

import os
import time
from pathlib import Path


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of all data files under a directory. Rewritten files get new names."""
    return {
        str(file.relative_to(directory)) for file in Path(directory).rglob("part-*")
    }


def backdate(file: Path, days: int) -> None:
    """Set a file's access and modification times to ``days`` days ago."""
    timestamp = time.time() - days * 86_400
    os.utime(file, (timestamp, timestamp))


def delete_last_commits(checkpoint_dir: Path | str) -> None:
    """Delete each query's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(checkpoint_dir).glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
