"""Locate and read tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

# Vocabularies are sent to every executor, so their size is limited.
MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory, name))


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file as text. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")
