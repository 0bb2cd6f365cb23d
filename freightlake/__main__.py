"""CLI entry point for ``python -m freightlake`` and ``spark-submit``."""

from freightlake.cli import main

if __name__ == "__main__":
    main()
