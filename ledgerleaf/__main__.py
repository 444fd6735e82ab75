"""Entry point for ``python -m ledgerleaf`` and ``spark-submit``."""

import sys

from ledgerleaf.cli import main

if __name__ == "__main__":
    sys.exit(main())
