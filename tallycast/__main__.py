"""Entry point for ``python -m tallycast``."""

from tallycast.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
