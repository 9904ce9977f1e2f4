"""Command-line entry point for the corpus jobs: ``python -m tillsight.llm``."""

from tillsight.cli import main
from tillsight.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
