"""Locate the vocabulary files of public tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory` (default: $TOKENIZER_DIR). The file is read only on the driver."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(directory, filename)
