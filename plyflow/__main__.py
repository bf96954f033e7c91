"""CLI entry point for ``python -m plyflow`` and ``spark-submit``."""

from plyflow.cli import main

main()
