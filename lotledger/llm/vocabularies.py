"""Read tokenizer files on the driver, so executors do not need a local copy."""

import os
from pathlib import Path

from lotledger.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The file contents are sent to every executor. The largest public vocabularies are about a tenth of this limit.
MAX_FILE_BYTES = 256 << 20


def read_vocabulary(file_path: str) -> bytes:
    """Read a tokenizer file as bytes. Relative paths are resolved against `TOKENIZER_DIR` if it is set."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file_path)
    if not path.is_file():
        raise InputError(
            f"missing tokenizer file: {path} (give a full path or set {TOKENIZER_DIR_ENV_VAR})"
        )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise InputError(f"{path} is too large to be a tokenizer's file")
    return path.read_bytes()
