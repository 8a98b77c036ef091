"""Entry point for ``python -m loadwright`` and ``spark-submit``."""

import sys

from loadwright.cli import main

sys.exit(main())
