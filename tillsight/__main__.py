"""CLI entry point for ``python -m tillsight`` and ``spark-submit``."""

from tillsight.cli import main

if __name__ == "__main__":
    main()
