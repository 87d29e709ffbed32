"""Command-line entry point for the corpus jobs: ``python -m starsift.llm``."""

from starsift import cli
from starsift.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
