"""CLI entry point for ``python -m grantlake`` and ``spark-submit``."""

import sys

from grantlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
