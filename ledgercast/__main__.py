"""CLI entry point for ``python -m ledgercast`` and ``spark-submit``."""

from ledgercast.cli import main

if __name__ == "__main__":
    main()
