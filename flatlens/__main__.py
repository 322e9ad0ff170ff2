"""CLI entry point: run ``python -m flatlens``, or pass this file to ``spark-submit``."""

import sys

from flatlens.cli import main

sys.exit(main())
