"""Command-line entry point for the corpus jobs: ``python -m propensity.llm <job> <data_dir>``."""

from propensity.cli import main
from propensity.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
