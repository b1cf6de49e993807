"""Entry point for ``python -m peerlake`` and for spark-submit."""

import sys

from peerlake.cli import main

sys.exit(main())
