"""CLI entry point. Run with ``python -m tidymill.llm`` or pass this file to ``spark-submit``."""

from tidymill.llm.jobs import main

main()
