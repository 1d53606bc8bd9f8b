"""Entry point for ``python -m playmart`` and for ``spark-submit``."""

import sys

from playmart.cli import main

sys.exit(main())
