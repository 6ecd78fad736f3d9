"""CLI entry point for ``python -m accessio`` and ``spark-submit``."""

from accessio.cli import main

if __name__ == "__main__":
    main()
