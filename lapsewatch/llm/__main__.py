"""CLI entry point for the corpus jobs: ``python -m lapsewatch.llm <job> [options]``."""

from lapsewatch import cli
from lapsewatch.llm import jobs

if __name__ == "__main__":
    cli.run_command(
        cli.discover_jobs([jobs]), "lapsewatch.llm", "Corpus preparation on Spark."
    )
