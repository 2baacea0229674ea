"""An append-only log of small, numbered JSON entries. The latest entry is the current state."""

import bisect
import json

from tallycast.sources.filesystem import Folder


class Journal:
    """Tracks the current state of a table, model registry or run. Assumes a single writer."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._known_length = 0

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        sequence_number = self._length()
        return (
            json.loads(self._folder.read_text(_entry_filename(sequence_number)))
            if sequence_number
            else {}
        )

    def add(self, entry: dict) -> None:
        """Atomically append ``entry``."""
        self._folder.write_text(_entry_filename(self._length() + 1), json.dumps(entry))

    def _length(self) -> int:
        """Return the number of entries.

        Sequence numbers are contiguous, so an exponential search finds the last one in logarithmic
        time without listing the folder.
        """

        def is_missing(offset: int) -> bool:
            return not (
                self._folder / _entry_filename(self._known_length + offset)
            ).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        first_missing = bisect.bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
        )
        self._known_length += first_missing - 1
        return self._known_length


def _entry_filename(sequence_number: int) -> str:
    return f"{sequence_number:010d}.json"
