"""Entry point for ``python -m riskcube`` and for ``spark-submit``."""

import sys

from riskcube.cli import main

if __name__ == "__main__":
    sys.exit(main())
