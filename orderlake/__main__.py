"""Entry point for ``python -m orderlake`` and ``spark-submit``."""

from orderlake.cli import main

main()
