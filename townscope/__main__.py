"""CLI entry point for `python -m townscope` and `spark-submit`."""

from townscope.cli import main

main()
