"""CLI entry point. Run with ``python -m tidymill``, or pass this file to ``spark-submit``."""

from tidymill.cli import main

main()
