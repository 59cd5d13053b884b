"""CLI entry point for ``python -m askonce`` and ``spark-submit``."""

from askonce.cli import main

if __name__ == "__main__":
    main()
