"""Entry point for `python -m lakewarden.llm` and for spark-submit."""

from lakewarden.llm.cli import main

main()
