"""CLI entry point for ``python -m docktide`` and ``spark-submit``."""

import sys

from docktide.cli import main

sys.exit(main())
