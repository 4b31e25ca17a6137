"""Entry point for ``python -m ledgerlens`` and ``spark-submit``."""

import sys

from ledgerlens.cli import main

sys.exit(main())
