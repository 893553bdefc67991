"""Fingerprints that record which inputs an output folder was built from.

The fingerprint file is stored inside the output folder and written last. Overwriting the folder
therefore removes it, and an incomplete write never has one.
"""

import hashlib

from tastetrail.storage.location import Location

_FINGERPRINT_FILE = "_BUILT_FROM"


def compute_fingerprint(*inputs: object) -> str:
    """Return a SHA-256 fingerprint of settings and file listings."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()


def matches_fingerprint(folder: Location, fingerprint: str) -> bool:
    """Return whether the folder was fully built from inputs with this fingerprint."""
    return folder.read_note(_FINGERPRINT_FILE) == {"stamp": fingerprint}


def write_fingerprint(folder: Location, fingerprint: str) -> None:
    """Record the input fingerprint in a folder that has just been written."""
    folder.write_note(_FINGERPRINT_FILE, {"stamp": fingerprint})
