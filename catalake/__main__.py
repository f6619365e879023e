"""CLI entry point for ``python -m catalake`` and ``spark-submit``."""

import sys

from catalake.cli import main

sys.exit(main())
