"""Entry point for ``python -m shelfmatch`` and ``spark-submit``."""

import sys

from shelfmatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
