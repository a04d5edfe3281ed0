"""CLI entry point. Run with ``python -m civicdesk``, or pass this file to ``spark-submit``."""

import sys

from civicdesk.cli import main

sys.exit(main())
