"""Entry point for ``python -m lettermend`` and for spark-submit."""

import sys

from lettermend.cli import main

if __name__ == "__main__":
    sys.exit(main())
