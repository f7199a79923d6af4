"""Entry point for ``python -m kinolake`` and ``spark-submit``."""

import sys

from kinolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
