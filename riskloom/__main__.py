"""CLI entry point for ``python -m riskloom`` and ``spark-submit riskloom/__main__.py``."""

import sys

from riskloom.cli import main

sys.exit(main())
