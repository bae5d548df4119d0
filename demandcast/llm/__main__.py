"""Command-line interface for the corpus jobs: ``python -m demandcast.llm JOB --input FOLDER --output FOLDER``."""

from demandcast import cli
from demandcast.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
