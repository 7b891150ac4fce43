"""CLI entry point for ``python -m skygauge`` and ``spark-submit``."""

from skygauge.cli import main

main()
