"""Entry point for `python -m lakewarden` and for spark-submit."""

import sys

from lakewarden.cli import main

sys.exit(main())
