"""Entry point for ``python -m chainwright`` and for ``spark-submit``."""

import sys

from chainwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
